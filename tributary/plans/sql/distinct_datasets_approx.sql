-- distinct_datasets_approx: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (SELECT payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload),
m AS (
  SELECT e.payload, json_extract_string(x.value, '$.namespace') AS namespace, 'dataset' AS kind,
         json_extract_string(x.value, '$.name') AS name
  FROM e, json_each(e.payload, '$.inputs') x
  UNION ALL SELECT e.payload, json_extract_string(x.value, '$.namespace'), 'dataset', json_extract_string(x.value, '$.name')
  FROM e, json_each(e.payload, '$.outputs') x
  UNION ALL SELECT payload, json_extract_string(payload, '$.job.namespace'), 'job', json_extract_string(payload, '$.job.name') FROM e
)
SELECT namespace, count(DISTINCT name) FILTER (WHERE kind = 'dataset') AS approx_datasets,
       count(DISTINCT name) FILTER (WHERE kind = 'job') AS approx_jobs, count(DISTINCT payload) AS n_events
FROM m WHERE namespace IS NOT NULL GROUP BY namespace
