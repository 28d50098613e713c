-- dbt_run_events: the expected result, as DuckDB SQL over the tables registered as views
WITH files AS (
  SELECT artifact_set, file_name, any_value(content) AS content, any_value(project) AS project
  FROM dbt_files GROUP BY ALL
), parsed AS (
  SELECT artifact_set, file_name, project, CASE WHEN json_valid(content) THEN content END AS doc FROM files
), sets AS (
  SELECT artifact_set, any_value(project) AS project,
    max(CASE WHEN file_name = 'manifest.json' THEN doc END) AS m,
    max(CASE WHEN file_name = 'run_results.json' THEN doc END) AS r,
    max(CASE WHEN file_name = 'catalog.json' THEN doc END) AS c
  FROM parsed GROUP BY artifact_set
), info AS (
  SELECT *, try_cast(nullif(regexp_extract(json_extract_string(m, '$.metadata.dbt_schema_version'), 'v(\d+)\.json$', 1), '') AS INTEGER) AS mv,
            try_cast(nullif(regexp_extract(json_extract_string(r, '$.metadata.dbt_schema_version'), 'v(\d+)\.json$', 1), '') AS INTEGER) AS rv,
            try_cast(nullif(regexp_extract(json_extract_string(c, '$.metadata.dbt_schema_version'), 'v(\d+)\.json$', 1), '') AS INTEGER) AS cv,
            json_extract_string(r, '$.args.which') AS command
  FROM sets
), acc AS (
  SELECT *, coalesce(mv >= 2 AND rv >= 2 AND command IN ('run', 'test', 'build'), false) AS accepted FROM info
),
res AS (
  SELECT a.artifact_set, a.m, a.command, json_extract_string(x.value, '$.unique_id') AS uid,
         json_extract_string(x.value, '$.status') AS status, x.value AS rv
  FROM acc a, json_each(a.r, '$.results') x
  WHERE a.accepted AND a.command IN ('run', 'build') AND starts_with(json_extract_string(x.value, '$.unique_id'), 'model.')
), withnode AS (
  SELECT res.*, n.value AS node,
    (SELECT t.value FROM json_each(res.rv, '$.timing') t WHERE json_extract_string(t.value, '$.name') = 'execute' LIMIT 1) AS ex
  FROM res, json_each(res.m, '$.nodes') n WHERE n.key = res.uid
), ev AS (
  SELECT *, 'START' AS event_type, json_extract_string(ex, '$.started_at') AS t FROM withnode WHERE status IN ('success', 'error')
  UNION ALL SELECT *, 'COMPLETE', json_extract_string(ex, '$.completed_at') FROM withnode WHERE status = 'success'
  UNION ALL SELECT *, 'FAIL', json_extract_string(ex, '$.completed_at') FROM withnode WHERE status = 'error'
)
SELECT artifact_set, uid AS unique_id, event_type, (CASE WHEN regexp_full_match(trim(t), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(t), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS event_ts, 'dbt' AS job_namespace,
  json_extract_string(node, '$.database') || '.' || json_extract_string(node, '$.schema') || '.' || regexp_replace(uid, '^model\.', '')
    || CASE WHEN command = 'build' THEN '.build.run' ELSE '' END AS job_name,
  CASE WHEN event_type <> 'FAIL' THEN json_extract_string(node, '$.database') || '.' || json_extract_string(node, '$.schema')
    || '.' || json_extract_string(node, '$.name') END AS output
FROM ev
