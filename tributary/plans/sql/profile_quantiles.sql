-- profile_quantiles: the expected result, as DuckDB SQL over the tables registered as views
SELECT 'l_quantity' AS "column", '0.25' AS quantile, (SELECT quantile_disc(l_quantity, 0.25) FROM lineitem WHERE l_quantity IS NOT NULL) AS value
UNION ALL
SELECT 'l_quantity' AS "column", '0.5' AS quantile, (SELECT quantile_disc(l_quantity, 0.5) FROM lineitem WHERE l_quantity IS NOT NULL) AS value
UNION ALL
SELECT 'l_quantity' AS "column", '0.75' AS quantile, (SELECT quantile_disc(l_quantity, 0.75) FROM lineitem WHERE l_quantity IS NOT NULL) AS value
UNION ALL
SELECT 'l_quantity' AS "column", '0.95' AS quantile, (SELECT quantile_disc(l_quantity, 0.95) FROM lineitem WHERE l_quantity IS NOT NULL) AS value
UNION ALL
SELECT 'l_extendedprice' AS "column", '0.25' AS quantile, (SELECT quantile_disc(l_extendedprice, 0.25) FROM lineitem WHERE l_extendedprice IS NOT NULL) AS value
UNION ALL
SELECT 'l_extendedprice' AS "column", '0.5' AS quantile, (SELECT quantile_disc(l_extendedprice, 0.5) FROM lineitem WHERE l_extendedprice IS NOT NULL) AS value
UNION ALL
SELECT 'l_extendedprice' AS "column", '0.75' AS quantile, (SELECT quantile_disc(l_extendedprice, 0.75) FROM lineitem WHERE l_extendedprice IS NOT NULL) AS value
UNION ALL
SELECT 'l_extendedprice' AS "column", '0.95' AS quantile, (SELECT quantile_disc(l_extendedprice, 0.95) FROM lineitem WHERE l_extendedprice IS NOT NULL) AS value
UNION ALL
SELECT 'l_discount' AS "column", '0.25' AS quantile, (SELECT quantile_disc(l_discount, 0.25) FROM lineitem WHERE l_discount IS NOT NULL) AS value
UNION ALL
SELECT 'l_discount' AS "column", '0.5' AS quantile, (SELECT quantile_disc(l_discount, 0.5) FROM lineitem WHERE l_discount IS NOT NULL) AS value
UNION ALL
SELECT 'l_discount' AS "column", '0.75' AS quantile, (SELECT quantile_disc(l_discount, 0.75) FROM lineitem WHERE l_discount IS NOT NULL) AS value
UNION ALL
SELECT 'l_discount' AS "column", '0.95' AS quantile, (SELECT quantile_disc(l_discount, 0.95) FROM lineitem WHERE l_discount IS NOT NULL) AS value
