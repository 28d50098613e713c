-- warehouse_job_stats: the expected result, as DuckDB SQL over the tables registered as views
WITH j AS (
  SELECT json_extract_string(jobReference, '$.jobId') AS job_id, any_value(statistics) AS s, any_value(status) AS st
  FROM bq_jobs GROUP BY 1
), k AS (
  SELECT job_id, s, st, coalesce(json_array_length(s, '$.query.queryPlan'), 0) AS n_stages,
    try_cast(json_extract_string(s, '$.query.queryPlan[#-1].recordsWritten') AS BIGINT) AS r,
    try_cast(json_extract_string(s, '$.query.queryPlan[#-1].shuffleOutputBytes') AS BIGINT) AS z,
    json_extract_string(s, '$.query.statementType') AS stype,
    json_extract(s, '$.query.cacheHit')::VARCHAR = 'true' AS hit
  FROM j
)
SELECT job_id,
  CASE WHEN n_stages > 0 THEN false WHEN stype IN ('CREATE_VIEW', 'CREATE_TABLE', 'ALTER_TABLE') THEN false
       WHEN coalesce(hit, false) THEN true END AS cached,
  CASE WHEN n_stages > 0 THEN try_cast(json_extract_string(s, '$.query.totalBytesBilled') AS BIGINT) END AS billed_bytes,
  CASE WHEN n_stages > 0 AND r IS NOT NULL AND z IS NOT NULL THEN r END AS "rows",
  CASE WHEN n_stages > 0 AND r IS NOT NULL AND z IS NOT NULL THEN z END AS size,
  CASE WHEN n_stages = 0 AND coalesce(stype NOT IN ('CREATE_VIEW', 'CREATE_TABLE', 'ALTER_TABLE'), true)
            AND NOT coalesce(hit, false)
       THEN CASE WHEN coalesce(json_extract_string(st, '$.state'), '') <> 'DONE' THEN 'running job' ELSE 'missing queryPlan' END END AS error
FROM k
