-- read_events: the expected result, as DuckDB SQL over the tables registered as views
WITH m AS (
  SELECT msg_id, payload, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM lineage_msgs
)
SELECT msg_id,
  CASE WHEN ok THEN json_extract_string(payload, '$.eventType') END AS event_type, CASE WHEN ok THEN json_extract_string(payload, '$.eventTime') END AS event_time,
  CASE WHEN ok THEN json_extract_string(payload, '$.producer') END AS producer, CASE WHEN ok THEN json_extract_string(payload, '$.schemaURL') END AS schema_url,
  CASE WHEN ok THEN json_extract_string(payload, '$.run.runId') END AS run_id, CASE WHEN ok THEN json_extract_string(payload, '$.job.namespace') END AS job_namespace,
  CASE WHEN ok THEN json_extract_string(payload, '$.job.name') END AS job_name,
  CASE WHEN ok THEN coalesce(list_sort(list_distinct(CASE WHEN json_type(payload, '$.run.facets') = 'OBJECT' THEN json_keys(payload, '$.run.facets') END)), []) END AS run_facet_names,
  CASE WHEN ok THEN coalesce(list_sort(list_distinct(CASE WHEN json_type(payload, '$.job.facets') = 'OBJECT' THEN json_keys(payload, '$.job.facets') END)), []) END AS job_facet_names,
  CASE WHEN ok THEN CAST(coalesce(CASE WHEN json_type(payload, '$.inputs') = 'ARRAY' THEN json_array_length(payload, '$.inputs') END, 0) AS INTEGER) END AS n_inputs,
  CASE WHEN ok THEN CAST(coalesce(CASE WHEN json_type(payload, '$.outputs') = 'ARRAY' THEN json_array_length(payload, '$.outputs') END, 0) AS INTEGER) END AS n_outputs,
  CASE WHEN NOT ok THEN payload END AS corrupt_record
FROM m
