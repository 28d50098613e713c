-- dbt_test_health: the expected result, as DuckDB SQL over the tables registered as views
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
  SELECT a.artifact_set, a.project, a.m, (CASE WHEN regexp_full_match(trim(json_extract_string(a.r, '$.metadata.generated_at')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN (SELECT try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.' || rpad(left(g.f, 6), 6, '0') || CASE WHEN g.z IN ('', 'Z') THEN '+00:00' ELSE g.z END AS TIMESTAMPTZ) FROM (SELECT regexp_extract(trim(json_extract_string(a.r, '$.metadata.generated_at')), '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$', ['y','mo','d','h','mi','s','f','z']) AS g)) END) AS gen,
         json_extract_string(x.value, '$.unique_id') AS uid, json_extract_string(x.value, '$.status') AS status
  FROM acc a, json_each(a.r, '$.results') x
  WHERE a.accepted AND a.command IN ('test', 'build') AND starts_with(json_extract_string(x.value, '$.unique_id'), 'test.')
), parents AS (
  SELECT res.artifact_set, res.uid, CAST(p.key AS INTEGER) AS pos, json_extract_string(p.value, '$') AS parent
  FROM res, json_each(res.m, '$.parent_map') pm, json_each(pm.value) p
  WHERE pm.key = res.uid AND (starts_with(json_extract_string(p.value, '$'), 'model.')
                              OR starts_with(json_extract_string(p.value, '$'), 'source.'))
), attached AS (
  SELECT r.project, r.artifact_set, r.gen, lp.model, coalesce(r.status = 'pass', false) AS ok
  FROM res r JOIN (SELECT artifact_set, uid, arg_max(parent, pos) AS model FROM parents GROUP BY ALL) lp USING (artifact_set, uid)
)
SELECT project, model AS unique_id, count(DISTINCT artifact_set) AS n_invocations, count(*) AS n_results,
       count(*) FILTER (WHERE NOT ok) AS n_failed, max(gen) FILTER (WHERE NOT ok) AS last_failure_at
FROM attached GROUP BY ALL
