-- attach_versions: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (
  SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload
), f AS (
  SELECT msg_id, payload, json_extract_string(payload, '$.run.runId') AS run_id, json_extract_string(payload, '$.job.namespace') AS ns, json_extract_string(payload, '$.job.name') AS nm,
         json_extract_string(payload, '$.eventType') AS et, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts
  FROM e
), g AS (SELECT * FROM f WHERE run_id IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT run_id, min(ts) AS start FROM g WHERE et = 'START' GROUP BY run_id),
ins AS (
  SELECT DISTINCT g.run_id, json_extract_string(x.value, '$.namespace') AS namespace, json_extract_string(x.value, '$.name') AS name
  FROM g, json_each(g.payload, '$.inputs') x
), rec AS (
  SELECT json_extract_string(x.value, '$.namespace') AS namespace, json_extract_string(x.value, '$.name') AS name,
         g.ts, g.msg_id, json_extract_string(x.value, '$.facets.version.datasetVersion') AS version
  FROM g, json_each(g.payload, '$.outputs') x WHERE g.et = 'COMPLETE'
)
SELECT i.run_id, i.namespace, i.name,
       (SELECT arg_max(r.version, (r.ts, r.msg_id)) FROM rec r
        WHERE r.namespace = i.namespace AND r.name = i.name AND r.version IS NOT NULL AND r.ts <= s.start) AS version
FROM ins i JOIN starts s USING (run_id) WHERE i.namespace IS NOT NULL AND i.name IS NOT NULL
