-- nominal_windows: the expected result, as DuckDB SQL over the tables registered as views
SELECT dag_id, dag_run_id,
  strftime(timezone('UTC', any_value(execution_date)), '%Y-%m-%dT%H:%M:%S.%fZ') AS nominal_start,
  strftime(timezone('UTC', any_value(execution_date) + CASE any_value(schedule_interval) WHEN '@hourly' THEN INTERVAL 1 HOUR
    WHEN '@daily' THEN INTERVAL 1 DAY WHEN '@weekly' THEN INTERVAL 7 DAY END), '%Y-%m-%dT%H:%M:%S.%fZ') AS nominal_end,
  any_value(external_trigger) AS external_trigger
FROM airflow_tasks GROUP BY dag_id, dag_run_id
