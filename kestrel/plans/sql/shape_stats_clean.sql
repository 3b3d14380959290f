-- Typed stroke-count rows with whole-row duplicates removed.
SELECT DISTINCT * FROM (SELECT key_id, word,
         CASE lower(trim(recognized, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS recognized,
         CASE WHEN regexp_full_match(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN try_cast(trim(Total_Strokes, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS total_strokes
  FROM sketch_stats)
