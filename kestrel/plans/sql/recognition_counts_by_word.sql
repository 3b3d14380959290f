-- Recognition counts of valid drawings for every word.
SELECT word, count(*) AS valid,
       count(*) FILTER (WHERE recognized) AS recognized,
       count(*) FILTER (WHERE NOT recognized AND coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC')
           AND isodow(try_strptime(substr("timestamp", 1, 19), '%Y-%m-%d %H:%M:%S')) IN (6, 7), false)) AS unrecognized_weekend
FROM sketches
WHERE coalesce(regexp_full_match(word, '[\p{L}\s]*'), false)
  AND recognized IS NOT NULL
  AND coalesce(len(drawing) >= 1 AND list_bool_and(list_transform(drawing, lambda s: coalesce(len(s) = 2, false))), false)
  AND coalesce(length(countrycode) = 2 AND regexp_matches(countrycode, '\p{Lu}')
               AND NOT regexp_matches(countrycode, '[\p{Ll}\p{Lt}]'), false)
  AND coalesce(regexp_full_match(key_id, '\p{N}{16}'), false)
GROUP BY word
