-- dbt_model_inputs: the expected result, as DuckDB SQL over the tables registered as views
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
  SELECT a.artifact_set, a.m, json_extract_string(x.value, '$.unique_id') AS uid
  FROM acc a, json_each(a.r, '$.results') x
  WHERE a.accepted AND a.command IN ('run', 'build') AND starts_with(json_extract_string(x.value, '$.unique_id'), 'model.')
    AND coalesce(json_extract_string(x.value, '$.status'), '') <> 'skipped'
), nodes AS (
  SELECT a.artifact_set, x.key AS uid, json_extract_string(x.value, '$.database') || '.' || json_extract_string(x.value, '$.schema')
         || '.' || json_extract_string(x.value, '$.name') AS ds
  FROM acc a, json_each(a.m, '$.nodes') x
  UNION ALL
  SELECT a.artifact_set, x.key, json_extract_string(x.value, '$.database') || '.' || json_extract_string(x.value, '$.schema')
         || '.' || json_extract_string(x.value, '$.name')
  FROM acc a, json_each(a.m, '$.sources') x
), parents AS (
  SELECT res.artifact_set, res.uid, json_extract_string(p.value, '$') AS parent
  FROM res, json_each(res.m, '$.parent_map') pm, json_each(pm.value) p
  WHERE pm.key = res.uid
)
SELECT DISTINCT p.artifact_set, mn.ds AS model, pn.ds AS input
FROM parents p
JOIN nodes pn ON pn.artifact_set = p.artifact_set AND pn.uid = p.parent
JOIN nodes mn ON mn.artifact_set = p.artifact_set AND mn.uid = p.uid
WHERE starts_with(p.parent, 'model.') OR starts_with(p.parent, 'source.')
