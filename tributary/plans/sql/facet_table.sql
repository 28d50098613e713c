-- facet_table: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload),
f AS (
  SELECT msg_id, payload,
    CASE WHEN json_type(payload, '$.run.facets.parent') = 'OBJECT' THEN 'parent'
         WHEN json_type(payload, '$.run.facets.parentRun') = 'OBJECT' THEN 'parentRun' END AS alias
  FROM e
)
SELECT msg_id, json_extract_string(payload, '$.run.runId') AS run_id,
       json_extract_string(payload, '$.run.facets.' || alias || '.run.runId') AS parent_run_id,
       json_extract_string(payload, '$.run.facets.' || alias || '.job.namespace') AS parent_job_namespace,
       json_extract_string(payload, '$.run.facets.' || alias || '.job.name') AS parent_job_name, alias
FROM f WHERE alias IS NOT NULL
