-- dataset_history: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload),
f AS (SELECT msg_id, payload, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts FROM e),
o AS (
  SELECT f.msg_id, f.ts, CAST(x.key AS INTEGER) AS pos, json_extract_string(x.value, '$.namespace') AS namespace,
         json_extract_string(x.value, '$.name') AS name, x.value AS d
  FROM f, json_each(f.payload, '$.outputs') x WHERE f.ts IS NOT NULL
), q AS (
  SELECT * FROM o WHERE json_type(d, '$.facets.lifecycleStateChange') NOT IN ('NULL') OR json_type(d, '$.facets.version') NOT IN ('NULL')
         OR json_type(d, '$.facets.schema') NOT IN ('NULL')
), firsts AS (SELECT namespace, name, msg_id, arg_min(d, pos) AS d, any_value(ts) AS ts FROM q GROUP BY ALL),
r AS (
  SELECT namespace, name, ts AS event_ts, msg_id,
    json_extract_string(d, '$.facets.lifecycleStateChange.lifecycleStateChange') AS lifecycle,
    json_extract_string(d, '$.facets.version.datasetVersion') AS version,
    CASE WHEN json_type(d, '$.facets.schema') = 'OBJECT' AND json_type(d, '$.facets.schema.fields') = 'ARRAY'
         THEN json_extract_string(d, '$.facets.schema.fields[*].name') END AS schema_fields,
    json_extract_string(d, '$.facets.lifecycleStateChange.previousIdentifier.name') AS previous_name
  FROM firsts
)
SELECT *, last_value(version IGNORE NULLS) OVER w AS prev_version, last_value(schema_fields IGNORE NULLS) OVER w AS prev_schema_fields
FROM r WINDOW w AS (PARTITION BY namespace, name ORDER BY event_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
