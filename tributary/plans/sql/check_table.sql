-- check_table: the expected result, as DuckDB SQL over the tables registered as views
WITH m AS (
  SELECT count(*) AS rc, count(*) - count(l_shipdate) AS nn, count(DISTINCT l_linestatus) AS dl, sum(l_quantity) AS sq,
         min(l_discount) AS mind, max(l_discount) AS maxd, quantile_disc(l_quantity, 0.5) AS med,
         count(DISTINCT l_returnflag) FILTER (WHERE l_returnflag NOT IN ('A', 'N', 'R')) AS outside
  FROM lineitem
)
SELECT * FROM (
  SELECT 1 AS position, 'row_count_between' AS assertion, NULL AS "column", CAST(rc AS DOUBLE) AS observed, rc >= 1 AS success FROM m
  UNION ALL SELECT 2, 'not_null', 'l_shipdate', nn, nn = 0 FROM m
  UNION ALL SELECT 3, 'distinct_count_between', 'l_linestatus', dl, dl BETWEEN 1 AND 2 FROM m
  UNION ALL SELECT 4, 'sum_between', 'l_quantity', sq, coalesce(sq >= 0, false) FROM m
  UNION ALL SELECT 5, 'min_between', 'l_discount', mind, coalesce(mind BETWEEN 0 AND 0.1, false) FROM m
  UNION ALL SELECT 6, 'max_between', 'l_discount', maxd, coalesce(maxd BETWEEN 0 AND 0.1, false) FROM m
  UNION ALL SELECT 7, 'quantiles_between', 'l_quantity', med, coalesce(med BETWEEN 1 AND 50, false) FROM m
  UNION ALL SELECT 8, 'values_in_set', 'l_returnflag', outside, outside = 0 FROM m
)
