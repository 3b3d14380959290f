-- Every source with all its destinations sorted as text.
WITH t AS (SELECT line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM link_lines),
edges AS (
  SELECT line_no, substr(t, 1, strpos(t, chr(9)) - 1) AS src, substr(t, strpos(t, chr(9)) + 1) AS dst
  FROM t WHERE strpos(t, '#') = 0 AND strpos(t, chr(9)) > 0
)
SELECT src, list_sort(list(dst)) AS dsts FROM edges GROUP BY src
