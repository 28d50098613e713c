-- read_dbt: the expected result, as DuckDB SQL over the tables registered as views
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
)
SELECT artifact_set, mv AS manifest_version, rv AS results_version, cv AS catalog_version, command, accepted,
  accepted AND (coalesce(mv > 4, false) OR coalesce(rv > 4, false) OR coalesce(cv > 1, false)) AS warning,
  accepted AND coalesce(cv >= 1, false) AS catalog_used,
  CAST(len(list_filter(json_keys(m, '$.nodes'), lambda k: starts_with(k, 'model.'))) AS INTEGER) AS n_models,
  CAST(len(list_filter(json_keys(m, '$.nodes'), lambda k: starts_with(k, 'test.'))) AS INTEGER) AS n_tests,
  CAST(json_array_length(r, '$.results') AS INTEGER) AS n_results
FROM acc
