-- lineage_components: the expected result, as DuckDB SQL over the tables registered as views
WITH RECURSIVE e AS (SELECT payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload),
j AS (
  SELECT payload, CASE WHEN json_extract_string(payload, '$.job.namespace') IS NOT NULL AND json_extract_string(payload, '$.job.name') IS NOT NULL
                       THEN 'job:' || json_extract_string(payload, '$.job.namespace') || '/' || json_extract_string(payload, '$.job.name') END AS job FROM e
), ds AS (
  SELECT j.job, json_extract_string(x.value, '$.namespace') || '/' || json_extract_string(x.value, '$.name') AS d
  FROM j, json_each(j.payload, '$.inputs') x
  UNION ALL SELECT j.job, json_extract_string(x.value, '$.namespace') || '/' || json_extract_string(x.value, '$.name')
  FROM j, json_each(j.payload, '$.outputs') x
), nodes AS (
  SELECT DISTINCT job AS node, 'job' AS kind FROM j WHERE job IS NOT NULL
  UNION SELECT DISTINCT d, 'dataset' FROM ds WHERE d IS NOT NULL
), links AS (
  SELECT DISTINCT job AS a, d AS b FROM ds WHERE job IS NOT NULL AND d IS NOT NULL
  UNION SELECT DISTINCT d, job FROM ds WHERE job IS NOT NULL AND d IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT n.node, n.kind, c.component, count(*) OVER (PARTITION BY c.component) AS component_size
FROM nodes n JOIN comp c USING (node)
