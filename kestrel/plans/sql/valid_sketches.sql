-- Sketch rows passing the five validity rules, columns unchanged.
SELECT key_id, word, countrycode, "timestamp", recognized, drawing
FROM sketches
WHERE coalesce(regexp_full_match(word, '[\p{L}\s]*'), false)
  AND recognized IS NOT NULL
  AND coalesce(len(drawing) >= 1 AND list_bool_and(list_transform(drawing, lambda s: coalesce(len(s) = 2, false))), false)
  AND coalesce(length(countrycode) = 2 AND regexp_matches(countrycode, '\p{Lu}')
               AND NOT regexp_matches(countrycode, '[\p{Ll}\p{Lt}]'), false)
  AND coalesce(regexp_full_match(key_id, '\p{N}{16}'), false)
