-- validation_assertions: the expected result, as DuckDB SQL over the tables registered as views
SELECT validation_id, CAST(x.key AS INTEGER) + 1 AS position,
  json_extract_string(x.value, '$.expectation_config.expectation_type') AS expectation_type,
  json_extract_string(x.value, '$.expectation_config.kwargs.column') AS "column",
  CAST(json_extract(x.value, '$.success') AS BOOLEAN) AS success
FROM ge_results, json_each(results) x
