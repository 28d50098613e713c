-- warehouse_cost_by_table: the expected result, as DuckDB SQL over the tables registered as views
WITH j AS (
  SELECT json_extract_string(jobReference, '$.jobId') AS job_id, any_value(statistics) AS statistics, any_value(status) AS status
  FROM bq_jobs GROUP BY 1
), t AS (
  SELECT DISTINCT j.job_id, json_extract_string(x.value, '$.projectId') || '.' || json_extract_string(x.value, '$.datasetId')
         || '.' || json_extract_string(x.value, '$.tableId') AS "table",
         coalesce(CAST(json_extract(j.statistics, '$.query.cacheHit') AS VARCHAR) = 'true', false) AS cached,
         coalesce(try_cast(json_extract_string(j.statistics, '$.query.totalBytesBilled') AS BIGINT), 0) AS billed,
         json_type(j.status, '$.errorResult') IS NOT NULL AND json_type(j.status, '$.errorResult') <> 'NULL' AS failed
  FROM j, json_each(j.statistics, '$.query.referencedTables') x
)
SELECT "table", count(*) AS n_jobs, count(*) FILTER (WHERE cached) AS n_cached, CAST(sum(billed) AS BIGINT) AS billed_bytes,
       count(*) FILTER (WHERE failed) AS n_errors
FROM t WHERE "table" IS NOT NULL GROUP BY 1
