-- run_hierarchy: the expected result, as DuckDB SQL over the tables registered as views
WITH RECURSIVE e AS (SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload),
f AS (
  SELECT msg_id, json_extract_string(payload, '$.run.runId') AS run_id,
         coalesce(json_extract_string(payload, '$.run.facets.parent.run.runId'),
                  json_extract_string(payload, '$.run.facets.parentRun.run.runId')) AS parent
  FROM e
), p AS (
  SELECT run_id, arg_max(parent, msg_id) FILTER (WHERE parent IS NOT NULL) AS parent_run_id
  FROM f WHERE run_id IS NOT NULL GROUP BY run_id
), nodes AS (
  SELECT n.run_id, p.parent_run_id FROM (SELECT run_id FROM p UNION SELECT parent_run_id FROM p WHERE parent_run_id IS NOT NULL) n
  LEFT JOIN p USING (run_id)
), up(run_id, anc, d) AS (
  SELECT run_id, run_id, 0 FROM nodes
  UNION ALL
  SELECT u.run_id, n.parent_run_id, u.d + 1 FROM up u JOIN nodes n ON n.run_id = u.anc
  WHERE n.parent_run_id IS NOT NULL AND u.d < (SELECT count(*) FROM nodes)
), roots AS (
  SELECT u.run_id, u.anc AS root_run_id, u.d AS depth FROM up u JOIN nodes n ON n.run_id = u.anc WHERE n.parent_run_id IS NULL
)
SELECT n.run_id, n.parent_run_id, r.root_run_id, CAST(r.depth AS INTEGER) AS depth
FROM nodes n LEFT JOIN roots r USING (run_id)
