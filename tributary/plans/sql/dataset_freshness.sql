-- dataset_freshness: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (
  SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload
), f AS (
  SELECT msg_id, payload, json_extract_string(payload, '$.run.runId') AS run_id, json_extract_string(payload, '$.job.namespace') AS ns, json_extract_string(payload, '$.job.name') AS nm,
         json_extract_string(payload, '$.eventType') AS et, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts
  FROM e
), g AS (SELECT * FROM f WHERE run_id IS NOT NULL AND ns IS NOT NULL AND nm IS NOT NULL AND ts IS NOT NULL),
bad AS (SELECT DISTINCT run_id FROM g WHERE et IN ('FAIL', 'ABORT')),
w AS (
  SELECT g.run_id, g.msg_id, g.ts, g.ns, g.nm, json_extract_string(x.value, '$.namespace') AS namespace,
         json_extract_string(x.value, '$.name') AS name
  FROM g, json_each(g.payload, '$.outputs') x
  WHERE g.et = 'COMPLETE' AND g.run_id NOT IN (SELECT run_id FROM bad)
), newest AS (SELECT max(ts) AS t FROM g)
SELECT namespace, name, max(ts) AS last_write, arg_max(ns, (ts, msg_id)) AS last_writer_namespace,
       arg_max(nm, (ts, msg_id)) AS last_writer_name, count(DISTINCT run_id) AS n_writes,
       (epoch_us((SELECT t FROM newest)) - epoch_us(max(ts))) / 3.6e9 AS stale_hours
FROM w WHERE namespace IS NOT NULL AND name IS NOT NULL GROUP BY namespace, name
