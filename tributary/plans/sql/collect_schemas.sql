-- collect_schemas: the expected result, as DuckDB SQL over the tables registered as views
WITH d AS (SELECT DISTINCT * FROM catalog_columns),
l AS (SELECT table_catalog, table_schema, table_name, max(snapshot_at) AS snapshot_at FROM d GROUP BY ALL)
SELECT table_catalog, table_schema, table_name,
       list({'name': column_name, 'type': coalesce(udt_name, data_type)} ORDER BY ordinal_position, column_name, coalesce(udt_name, data_type)) AS fields
FROM d JOIN l USING (table_catalog, table_schema, table_name, snapshot_at) GROUP BY ALL
