-- dbt_assertions: the expected result, as DuckDB SQL over the tables registered as views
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
  SELECT a.artifact_set, a.m, json_extract_string(x.value, '$.unique_id') AS uid, json_extract_string(x.value, '$.status') AS status
  FROM acc a, json_each(a.r, '$.results') x
  WHERE a.accepted AND a.command IN ('test', 'build') AND starts_with(json_extract_string(x.value, '$.unique_id'), 'test.')
), parents AS (
  SELECT res.artifact_set, res.uid, CAST(p.key AS INTEGER) AS pos, json_extract_string(p.value, '$') AS parent
  FROM res, json_each(res.m, '$.parent_map') pm, json_each(pm.value) p
  WHERE pm.key = res.uid AND (starts_with(json_extract_string(p.value, '$'), 'model.')
                              OR starts_with(json_extract_string(p.value, '$'), 'source.'))
), last_parent AS (SELECT artifact_set, uid, arg_max(parent, pos) AS model FROM parents GROUP BY ALL),
tnode AS (
  SELECT res.artifact_set, res.uid, res.status, n.value AS node
  FROM res LEFT JOIN (SELECT r2.artifact_set, x.key, x.value FROM (SELECT DISTINCT artifact_set, m FROM res) r2,
                      json_each(r2.m, '$.nodes') x) n ON n.artifact_set = res.artifact_set AND n.key = res.uid
)
SELECT t.artifact_set, t.uid AS test_id, lp.model,
  coalesce(json_extract_string(t.node, '$.test_metadata.name'), json_extract_string(t.node, '$.name')) AS assertion,
  json_extract_string(t.node, '$.test_metadata.kwargs.column_name') AS "column",
  coalesce(t.status = 'pass', false) AS success
FROM tnode t JOIN last_parent lp USING (artifact_set, uid)
