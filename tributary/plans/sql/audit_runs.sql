-- audit_runs: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (
  SELECT min(msg_id) AS msg_id, payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload
), f AS (
  SELECT msg_id, payload, json_extract_string(payload, '$.run.runId') AS run_id, json_extract_string(payload, '$.job.namespace') AS ns, json_extract_string(payload, '$.job.name') AS nm,
         json_extract_string(payload, '$.eventType') AS et, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts
  FROM e
), g AS (SELECT * FROM f WHERE run_id IS NOT NULL),
c AS (
  SELECT run_id, count(*) FILTER (WHERE et = 'START') AS n_start,
         count(*) FILTER (WHERE et IN ('COMPLETE', 'FAIL', 'ABORT')) AS n_term FROM g GROUP BY run_id
), o AS (
  SELECT run_id, count(*) FILTER (WHERE prev IS NOT NULL AND ts <= prev) AS n_bad FROM (
    SELECT run_id, ts, lag(ts) OVER (PARTITION BY run_id ORDER BY msg_id) AS prev FROM g WHERE ts IS NOT NULL
  ) GROUP BY run_id
), v AS (
  SELECT run_id, 'missing_start' AS violation, 0 AS n FROM c WHERE n_start = 0
  UNION ALL SELECT run_id, 'repeated_start', n_start FROM c WHERE n_start > 1
  UNION ALL SELECT run_id, 'missing_terminal', 0 FROM c WHERE n_term = 0
  UNION ALL SELECT run_id, 'repeated_terminal', n_term FROM c WHERE n_term > 1
  UNION ALL SELECT run_id, 'time_not_increasing', n_bad FROM o WHERE n_bad > 0
)
SELECT run_id, violation, CAST(n AS BIGINT) AS n FROM v
