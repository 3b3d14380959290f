-- One numeric rank per node of the stored rank vector; the greatest wins.
WITH ranks AS (
  SELECT trim(node, ' ' || chr(9) || chr(13) || chr(10)) AS node, max(r) AS rank
  FROM (SELECT node, CASE WHEN regexp_full_match(trim(rank, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN try_cast(trim(rank, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS r FROM link_ranks)
  WHERE r IS NOT NULL AND isfinite(r)
  GROUP BY 1
)
SELECT node, rank FROM ranks
