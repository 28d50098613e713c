-- warehouse_job_lineage: the expected result, as DuckDB SQL over the tables registered as views
WITH j AS (
  SELECT json_extract_string(jobReference, '$.jobId') AS job_id, any_value(statistics) AS s, any_value(configuration) AS c
  FROM bq_jobs GROUP BY 1
), k AS (
  SELECT *, coalesce(json_array_length(s, '$.query.queryPlan'), 0) AS n_stages,
    try_cast(json_extract_string(s, '$.query.queryPlan[#-1].recordsWritten') AS BIGINT) AS r,
    try_cast(json_extract_string(s, '$.query.queryPlan[#-1].shuffleOutputBytes') AS BIGINT) AS z
  FROM j
), ok AS (
  SELECT * FROM k WHERE n_stages > 0 OR json_extract_string(s, '$.query.statementType') IN ('CREATE_VIEW', 'CREATE_TABLE', 'ALTER_TABLE')
     OR coalesce(json_extract(s, '$.query.cacheHit')::VARCHAR = 'true', false)
), t AS (
  SELECT json_extract_string(tableReference, '$.projectId') AS p, json_extract_string(tableReference, '$.datasetId') AS d,
         json_extract_string(tableReference, '$.tableId') AS tb, json_type(schema) = 'OBJECT' AS has
  FROM bq_tables
), rows AS (
  SELECT DISTINCT ok.job_id, 'input' AS direction, json_extract_string(x.value, '$.projectId') AS p,
         json_extract_string(x.value, '$.datasetId') AS d, json_extract_string(x.value, '$.tableId') AS tb,
         NULL::BIGINT AS row_count, NULL::BIGINT AS size
  FROM ok, json_each(ok.s, '$.query.referencedTables') x
  UNION ALL
  SELECT job_id, 'output', json_extract_string(c, '$.query.destinationTable.projectId'),
         json_extract_string(c, '$.query.destinationTable.datasetId'), json_extract_string(c, '$.query.destinationTable.tableId'),
         CASE WHEN r IS NOT NULL AND z IS NOT NULL THEN r END, CASE WHEN r IS NOT NULL AND z IS NOT NULL THEN z END
  FROM ok WHERE json_type(c, '$.query.destinationTable') = 'OBJECT'
)
SELECT job_id, direction, p || '.' || d || '.' || tb AS "table", coalesce(t.has, false) AS has_schema, row_count, size
FROM rows LEFT JOIN t USING (p, d, tb)
