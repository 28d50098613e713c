-- identify_warehouses: the expected result, as DuckDB SQL over the tables registered as views
SELECT conn_id,
  CASE WHEN conn_type IN ('postgres', 'redshift') AND port IS NOT NULL THEN conn_type || '://' || host || ':' || port
       WHEN conn_type = 'snowflake' THEN 'snowflake://' || json_extract_string(extra, '$.extra__snowflake__account')
       WHEN conn_type = 'bigquery' THEN 'bigquery'
       WHEN conn_type = 'spark' AND method IN ('http', 'odbc', 'thrift')
         THEN 'spark://' || host || ':' || coalesce(CAST(port AS VARCHAR), CASE WHEN method = 'thrift' THEN '10001' ELSE '443' END)
  END AS namespace,
  CASE WHEN conn_type IN ('postgres', 'redshift') AND port IS NULL THEN 'missing port'
       WHEN conn_type IN ('postgres', 'redshift', 'snowflake', 'bigquery') THEN NULL
       WHEN conn_type = 'spark' AND coalesce(method IN ('http', 'odbc', 'thrift'), false) THEN NULL
       WHEN conn_type = 'spark' THEN 'unsupported method'
       ELSE 'unsupported type' END AS reason
FROM connections
