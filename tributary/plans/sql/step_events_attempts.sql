-- step_events_attempts: the expected result, as DuckDB SQL over the tables registered as views
WITH r AS (
  SELECT *, coalesce(sum(CASE WHEN event_type IN ('RUN_START', 'RUN_SUCCESS', 'RUN_FAILURE', 'RUN_CANCELED', 'PIPELINE_START',
       'PIPELINE_SUCCESS', 'PIPELINE_FAILURE', 'PIPELINE_CANCELED') THEN 1 ELSE 0 END)
       OVER (PARTITION BY run_id ORDER BY storage_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS epoch
  FROM dagster_log
), s AS (
  SELECT *, 1 + coalesce(sum(CASE WHEN event_type IN ('STEP_SUCCESS', 'STEP_FAILURE') THEN 1 ELSE 0 END)
       OVER (PARTITION BY run_id, step_key, epoch ORDER BY storage_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS attempt
  FROM r WHERE event_type IN ('STEP_START', 'STEP_SUCCESS', 'STEP_FAILURE')
)
SELECT storage_id, run_id AS parent_run_id, step_key, CAST(attempt AS INTEGER) AS attempt,
  CASE event_type WHEN 'STEP_START' THEN 'START' WHEN 'STEP_SUCCESS' THEN 'COMPLETE' ELSE 'FAIL' END AS event_type,
  CASE WHEN repository_name IS NOT NULL AND repository_name <> '' THEN repository_name ELSE 'default' END AS job_namespace,
  pipeline_name || '.' || step_key AS job_name
FROM s
