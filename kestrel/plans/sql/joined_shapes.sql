-- Every pair of a 'cat' shape row and a 'cat' stroke-count row with equal key.
WITH typed AS (SELECT key_id, word,
         CASE lower(trim(recognized, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS recognized,
         CASE WHEN regexp_full_match(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN try_cast(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS total_strokes
  FROM sketch_stats)
SELECT s.key_id, s.countrycode, t.recognized, t.total_strokes
FROM sketch_shapes s JOIN typed t ON s.key_id = t.key_id
WHERE s.word = 'cat' AND t.word = 'cat'
