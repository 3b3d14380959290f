-- Stroke and point statistics of valid drawings per word and recognition.
SELECT word, recognized, count(*) AS drawings,
       avg(len(drawing)) AS mean_strokes,
       avg(list_sum(list_transform(drawing, lambda s: coalesce(len(s[1]), 0)))) AS mean_points,
       max(len(drawing))::INTEGER AS max_strokes
FROM sketches
WHERE coalesce(regexp_full_match(word, '[\p{L}\s]*'), false)
  AND recognized IS NOT NULL
  AND coalesce(len(drawing) >= 1 AND list_bool_and(list_transform(drawing, lambda s: coalesce(len(s) = 2, false))), false)
  AND coalesce(length(countrycode) = 2 AND regexp_matches(countrycode, '\p{Lu}')
               AND NOT regexp_matches(countrycode, '[\p{Ll}\p{Lt}]'), false)
  AND coalesce(regexp_full_match(key_id, '\p{N}{16}'), false)
GROUP BY word, recognized
