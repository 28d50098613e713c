-- latest_facets: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (
  SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload
), f AS (
  SELECT msg_id, payload, json_extract_string(payload, '$.run.runId') AS run_id, json_extract_string(payload, '$.job.namespace') AS ns, json_extract_string(payload, '$.job.name') AS nm,
         json_extract_string(payload, '$.eventType') AS et, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts
  FROM e
), g AS (
  SELECT *, CASE WHEN et = 'START' THEN 0 WHEN et IN ('COMPLETE', 'FAIL', 'ABORT') THEN 1 ELSE 2 END AS rnk
  FROM f WHERE run_id IS NOT NULL AND ns IS NOT NULL AND nm IS NOT NULL AND ts IS NOT NULL
), rows AS (
  SELECT 'run' AS entity_type, g.run_id AS entity_key, x.key AS facet_name, x.value AS payload, g.run_id, g.ts, g.rnk, g.msg_id
  FROM g, json_each(g.payload, '$.run.facets') x
  UNION ALL SELECT 'job', concat_ws('/', g.ns, g.nm), x.key, x.value, g.run_id, g.ts, g.rnk, g.msg_id
  FROM g, json_each(g.payload, '$.job.facets') x
  UNION ALL SELECT 'dataset', concat_ws('/', json_extract_string(d.value, '$.namespace'), json_extract_string(d.value, '$.name')),
         x.key, x.value, g.run_id, g.ts, g.rnk, g.msg_id
  FROM g, json_each(g.payload, '$.inputs') d, json_each(d.value, '$.facets') x
  UNION ALL SELECT 'input', g.run_id || '|' || concat_ws('/', json_extract_string(d.value, '$.namespace'), json_extract_string(d.value, '$.name')),
         x.key, x.value, g.run_id, g.ts, g.rnk, g.msg_id
  FROM g, json_each(g.payload, '$.inputs') d, json_each(d.value, '$.inputFacets') x
  UNION ALL SELECT 'dataset', concat_ws('/', json_extract_string(d.value, '$.namespace'), json_extract_string(d.value, '$.name')),
         x.key, x.value, g.run_id, g.ts, g.rnk, g.msg_id
  FROM g, json_each(g.payload, '$.outputs') d, json_each(d.value, '$.facets') x
  UNION ALL SELECT 'output', g.run_id || '|' || concat_ws('/', json_extract_string(d.value, '$.namespace'), json_extract_string(d.value, '$.name')),
         x.key, x.value, g.run_id, g.ts, g.rnk, g.msg_id
  FROM g, json_each(g.payload, '$.outputs') d, json_each(d.value, '$.outputFacets') x
)
SELECT entity_type, entity_key, facet_name,
       CAST(arg_max(payload, (ts, rnk, msg_id, CAST(payload AS VARCHAR))) AS VARCHAR) AS payload,
       arg_max(run_id, (ts, rnk, msg_id, CAST(payload AS VARCHAR))) AS run_id, max(ts) AS event_ts
FROM rows WHERE json_type(payload) <> 'NULL' GROUP BY ALL
