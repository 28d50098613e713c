-- dbt_invocation_events: the expected result, as DuckDB SQL over the tables registered as views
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
inv AS (SELECT * FROM info WHERE command IN ('run', 'test', 'build')),
starts AS (
  SELECT i.artifact_set, min((CASE WHEN regexp_full_match(trim(json_extract_string(t.value, '$.started_at')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(t.value, '$.started_at')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END)) AS first_start
  FROM inv i, json_each(i.r, '$.results') x, json_each(x.value, '$.timing') t GROUP BY 1
), children AS (
  SELECT i.artifact_set, count(*) FILTER (WHERE i.command IN ('run', 'build')
         AND starts_with(json_extract_string(x.value, '$.unique_id'), 'model.')
         AND json_extract_string(x.value, '$.status') IN ('success', 'error')) AS n
  FROM inv i, json_each(i.r, '$.results') x GROUP BY 1
), base AS (
  SELECT i.artifact_set, i.project, (CASE WHEN regexp_full_match(trim(json_extract_string(i.r, '$.metadata.generated_at')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(i.r, '$.metadata.generated_at')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS gen, s.first_start,
         CAST(coalesce(c.n, 0) AS INTEGER) AS n_child_events
  FROM inv i LEFT JOIN starts s USING (artifact_set) LEFT JOIN children c USING (artifact_set)
)
SELECT artifact_set, 'START' AS event_type, coalesce(first_start, gen) AS event_ts, 'dbt' AS job_namespace,
       'dbt-run-' || project AS job_name, n_child_events FROM base
UNION ALL
SELECT artifact_set, 'COMPLETE', gen, 'dbt', 'dbt-run-' || project, n_child_events FROM base
