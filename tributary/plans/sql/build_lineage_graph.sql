-- build_lineage_graph: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (
  SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload
), f AS (
  SELECT msg_id, payload, json_extract_string(payload, '$.run.runId') AS run_id, json_extract_string(payload, '$.job.namespace') AS ns, json_extract_string(payload, '$.job.name') AS nm,
         json_extract_string(payload, '$.eventType') AS et, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts
  FROM e
), runs AS (
  SELECT run_id, arg_min(ns, msg_id) AS job_namespace, arg_min(nm, msg_id) AS job_name,
         CASE WHEN bool_or(et = 'FAIL') THEN 'FAIL' WHEN bool_or(et = 'ABORT') THEN 'ABORT'
              WHEN bool_or(et = 'COMPLETE') THEN 'COMPLETE' ELSE 'RUNNING' END AS state,
         min(ts) FILTER (WHERE et = 'START') AS started_at,
         max(ts) FILTER (WHERE et IN ('COMPLETE', 'FAIL', 'ABORT')) AS ended_at,
         max(ts) FILTER (WHERE et = 'COMPLETE') AS completed_at,
         max(ts) AS last_ts, count(*) AS n_events
  FROM f WHERE run_id IS NOT NULL AND ns IS NOT NULL AND nm IS NOT NULL GROUP BY run_id
), io AS (
  SELECT DISTINCT f.run_id, 'input' AS direction, json_extract_string(x.value, '$.namespace') AS namespace,
         json_extract_string(x.value, '$.name') AS name
  FROM f, json_each(f.payload, '$.inputs') x WHERE f.run_id IS NOT NULL AND f.ns IS NOT NULL AND f.nm IS NOT NULL
  UNION
  SELECT DISTINCT f.run_id, 'output', json_extract_string(x.value, '$.namespace'), json_extract_string(x.value, '$.name')
  FROM f, json_each(f.payload, '$.outputs') x WHERE f.run_id IS NOT NULL AND f.ns IS NOT NULL AND f.nm IS NOT NULL
), iok AS (SELECT * FROM io WHERE namespace IS NOT NULL AND name IS NOT NULL)
SELECT i.namespace AS src_namespace, i.name AS src_name, r.job_namespace, r.job_name,
       o.namespace AS dst_namespace, o.name AS dst_name, count(*) AS n_runs, max(r.completed_at) AS last_seen
FROM runs r JOIN iok i ON i.run_id = r.run_id AND i.direction = 'input'
JOIN iok o ON o.run_id = r.run_id AND o.direction = 'output'
WHERE r.state = 'COMPLETE' GROUP BY ALL
