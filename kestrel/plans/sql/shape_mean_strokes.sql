-- Mean strokes of 'cat' per recognition group: sum over all rows, repeats kept.
WITH typed AS (SELECT key_id, word,
         CASE lower(trim(recognized, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS recognized,
         CASE WHEN regexp_full_match(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN try_cast(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS total_strokes
  FROM sketch_stats),
m AS (
  SELECT recognized, floor(coalesce(sum(total_strokes), 0) / count(*) * 100000 + 0.5 + 1e-6) / 100000 AS mean
  FROM typed WHERE word = 'cat' AND recognized IS NOT NULL GROUP BY recognized
)
SELECT g.recognized, coalesce(m.mean, 0.0) AS mean
FROM (VALUES (true), (false)) g(recognized) LEFT JOIN m USING (recognized)
