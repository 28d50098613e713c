-- run_datasets: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (SELECT payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_extract_string(payload, '$.run.runId') IS NOT NULL)
SELECT DISTINCT json_extract_string(payload, '$.run.runId') AS run_id, 'input' AS direction, json_extract_string(x.value, '$.namespace') AS namespace,
       json_extract_string(x.value, '$.name') AS name
FROM e, json_each(e.payload, '$.inputs') x
WHERE json_extract_string(x.value, '$.namespace') IS NOT NULL AND json_extract_string(x.value, '$.name') IS NOT NULL
UNION
SELECT DISTINCT json_extract_string(payload, '$.run.runId'), 'output', json_extract_string(x.value, '$.namespace'), json_extract_string(x.value, '$.name')
FROM e, json_each(e.payload, '$.outputs') x
WHERE json_extract_string(x.value, '$.namespace') IS NOT NULL AND json_extract_string(x.value, '$.name') IS NOT NULL
