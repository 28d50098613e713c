-- profile_table: the expected result, as DuckDB SQL over the tables registered as views
SELECT * FROM (
  SELECT 'l_quantity' AS "column", count(*) AS row_count, count(*) - count(l_quantity) AS null_count,
         count(DISTINCT l_quantity) AS distinct_count, sum(l_quantity) AS sum, count(*) AS count,
         min(l_quantity) AS min, max(l_quantity) AS max FROM lineitem
  UNION ALL SELECT 'l_extendedprice', count(*), count(*) - count(l_extendedprice), count(DISTINCT l_extendedprice),
         sum(l_extendedprice), count(*), min(l_extendedprice), max(l_extendedprice) FROM lineitem
  UNION ALL SELECT 'l_discount', count(*), count(*) - count(l_discount), count(DISTINCT l_discount),
         sum(l_discount), count(*), min(l_discount), max(l_discount) FROM lineitem
  UNION ALL SELECT 'l_tax', count(*), count(*) - count(l_tax), count(DISTINCT l_tax), sum(l_tax), count(*),
         min(l_tax), max(l_tax) FROM lineitem
  UNION ALL SELECT 'l_returnflag', count(*), count(*) - count(l_returnflag), count(DISTINCT l_returnflag),
         NULL, count(*), NULL, NULL FROM lineitem
  UNION ALL SELECT 'l_linestatus', count(*), count(*) - count(l_linestatus), count(DISTINCT l_linestatus),
         NULL, count(*), NULL, NULL FROM lineitem
  UNION ALL SELECT 'l_shipdate', count(*), count(*) - count(l_shipdate), count(DISTINCT l_shipdate),
         NULL, count(*), NULL, NULL FROM lineitem
)
