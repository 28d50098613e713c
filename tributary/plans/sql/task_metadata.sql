-- task_metadata: the expected result, as DuckDB SQL over the tables registered as views
WITH t AS (SELECT *, regexp_extract(operator, '([^.]*)$', 1) AS op FROM airflow_tasks),
x AS (
  SELECT *, CASE op WHEN 'PostgresOperator' THEN 'postgres' WHEN 'SnowflakeOperator' THEN 'snowflake'
    WHEN 'BigQueryOperator' THEN 'bigquery' WHEN 'BigQueryExecuteQueryOperator' THEN 'bigquery'
    WHEN 'GreatExpectationsOperator' THEN 'great_expectations' WHEN 'BashOperator' THEN 'bash'
    WHEN 'PythonOperator' THEN 'python' END AS extractor FROM t
)
SELECT dag_id, task_id, dag_run_id, dag_id || '.' || task_id AS job_name, extractor,
       extractor IS NULL OR extractor IN ('bash', 'python') AS unknown_source,
       CASE op WHEN 'BashOperator' THEN 'bash' WHEN 'PythonOperator' THEN 'python' END AS source_language,
       CASE WHEN op = 'BashOperator' THEN bash_command END AS source_code
FROM x
