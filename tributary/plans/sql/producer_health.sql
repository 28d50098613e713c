-- producer_health: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (
  SELECT min(msg_id) AS msg_id, arg_min(received_at, msg_id) AS received_at, payload
  FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload
), f AS (
  SELECT msg_id, received_at, json_extract_string(payload, '$.producer') AS producer, json_extract_string(payload, '$.run.runId') AS run_id, json_extract_string(payload, '$.eventType') AS et,
         (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts, json_extract_string(payload, '$.job.namespace') AS ns, json_extract_string(payload, '$.job.name') AS nm
  FROM e
), closed AS (
  SELECT run_id, bool_or(coalesce(et IN ('COMPLETE', 'FAIL', 'ABORT'), false)) AS closed FROM f WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT producer, count(*) AS n_events,
       count(*) FILTER (WHERE run_id IS NULL OR ns IS NULL OR nm IS NULL
                        OR (et IS NOT NULL AND et NOT IN ('START', 'COMPLETE', 'ABORT', 'FAIL', 'OTHER')) OR ts IS NULL) AS n_invalid,
       count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (WHERE NOT c.closed) AS n_open_runs,
       count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 1 HOUR) AS n_late
FROM f LEFT JOIN closed c USING (run_id) GROUP BY producer
