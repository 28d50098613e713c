-- dbt_output_stats: the expected result, as DuckDB SQL over the tables registered as views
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
e AS (
  SELECT a.artifact_set, x.key AS unique_id, json_extract_string(a.m, '$.metadata.adapter_type') AS adapter,
         coalesce(CASE WHEN try_cast(json_extract_string(x.value, '$.stats.num_rows.value') AS DOUBLE) <> 0 THEN try_cast(json_extract_string(x.value, '$.stats.num_rows.value') AS DOUBLE) END, CASE WHEN try_cast(json_extract_string(x.value, '$.stats.row_count.value') AS DOUBLE) <> 0 THEN try_cast(json_extract_string(x.value, '$.stats.row_count.value') AS DOUBLE) END, CASE WHEN try_cast(json_extract_string(x.value, '$.stats.rows.value') AS DOUBLE) <> 0 THEN try_cast(json_extract_string(x.value, '$.stats.rows.value') AS DOUBLE) END) AS r, coalesce(CASE WHEN try_cast(json_extract_string(x.value, '$.stats.num_bytes.value') AS DOUBLE) <> 0 THEN try_cast(json_extract_string(x.value, '$.stats.num_bytes.value') AS DOUBLE) END, CASE WHEN try_cast(json_extract_string(x.value, '$.stats.bytes.value') AS DOUBLE) <> 0 THEN try_cast(json_extract_string(x.value, '$.stats.bytes.value') AS DOUBLE) END, CASE WHEN try_cast(json_extract_string(x.value, '$.stats.size.value') AS DOUBLE) <> 0 THEN try_cast(json_extract_string(x.value, '$.stats.size.value') AS DOUBLE) END) AS b
  FROM acc a, json_each(a.c, '$.nodes') x
  WHERE a.accepted AND coalesce(a.cv >= 1, false) AND starts_with(x.key, 'model.')
)
SELECT artifact_set, unique_id, CAST(trunc(r) AS BIGINT) AS row_count,
       CAST(trunc(CASE WHEN adapter = 'redshift' AND b IS NOT NULL THEN r * 1048576 ELSE b END) AS BIGINT) AS size
FROM e WHERE r IS NOT NULL
