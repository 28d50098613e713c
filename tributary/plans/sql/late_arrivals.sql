-- late_arrivals: the expected result, as DuckDB SQL over the tables registered as views
WITH f AS (
  SELECT msg_id, topic, received_at, json_extract_string(payload, '$.eventType') AS et, json_extract_string(payload, '$.run.runId') AS run_id, (CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(payload, '$.eventTime')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS ts
  FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), s AS (SELECT run_id, min(msg_id) AS start_msg FROM f WHERE et = 'START' AND run_id IS NOT NULL GROUP BY run_id)
SELECT topic, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE et IN ('COMPLETE', 'FAIL', 'ABORT') AND msg_id < s.start_msg) AS n_before_start
FROM f LEFT JOIN s USING (run_id) WHERE ts IS NOT NULL GROUP BY ALL
