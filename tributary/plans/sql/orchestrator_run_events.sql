-- orchestrator_run_events: the expected result, as DuckDB SQL over the tables registered as views
SELECT storage_id, run_id,
  CASE WHEN event_type IN ('RUN_START', 'PIPELINE_START') THEN 'START'
       WHEN event_type IN ('RUN_SUCCESS', 'PIPELINE_SUCCESS') THEN 'COMPLETE'
       WHEN event_type IN ('RUN_FAILURE', 'PIPELINE_FAILURE') THEN 'FAIL' ELSE 'ABORT' END AS event_type,
  make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)) AS event_ts,
  CASE WHEN repository_name IS NOT NULL AND repository_name <> '' THEN repository_name ELSE 'default' END AS job_namespace,
  pipeline_name AS job_name
FROM dagster_log
WHERE event_type IN ('RUN_START', 'RUN_SUCCESS', 'RUN_FAILURE', 'RUN_CANCELED',
                     'PIPELINE_START', 'PIPELINE_SUCCESS', 'PIPELINE_FAILURE', 'PIPELINE_CANCELED')
