-- As shape_unrecognized_by_country after removing repeated lines on both sides.
WITH typed AS (SELECT DISTINCT * FROM (SELECT key_id, word,
         CASE lower(trim(recognized, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS recognized,
         CASE WHEN regexp_full_match(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN try_cast(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS total_strokes
  FROM sketch_stats)),
shapes AS (SELECT DISTINCT * FROM sketch_shapes)
SELECT s.countrycode, count(*) AS n
FROM shapes s JOIN typed t ON s.key_id = t.key_id
WHERE s.word = 'cat' AND t.word = 'cat' AND t.recognized = false AND t.total_strokes < 5
GROUP BY s.countrycode
