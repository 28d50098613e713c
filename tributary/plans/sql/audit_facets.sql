-- audit_facets: the expected result, as DuckDB SQL over the tables registered as views
WITH e AS (SELECT payload FROM lineage_msgs WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' GROUP BY payload),
g AS (SELECT payload, json_extract_string(payload, '$.producer') AS producer, json_extract_string(payload, '$.schemaURL') AS url FROM e),
members AS (
  SELECT g.producer, x.key AS name, x.value AS v FROM g, json_each(g.payload, '$.run.facets') x
  UNION ALL SELECT g.producer, x.key, x.value FROM g, json_each(g.payload, '$.job.facets') x
  UNION ALL SELECT g.producer, x.key, x.value FROM g, json_each(g.payload, '$.inputs') d, json_each(d.value, '$.facets') x
  UNION ALL SELECT g.producer, x.key, x.value FROM g, json_each(g.payload, '$.inputs') d, json_each(d.value, '$.inputFacets') x
  UNION ALL SELECT g.producer, x.key, x.value FROM g, json_each(g.payload, '$.outputs') d, json_each(d.value, '$.facets') x
  UNION ALL SELECT g.producer, x.key, x.value FROM g, json_each(g.payload, '$.outputs') d, json_each(d.value, '$.outputFacets') x
), findings AS (
  SELECT producer, 'bad_custom_key' AS finding, name AS value FROM members
  WHERE name NOT IN ('nominalTime', 'parent', 'documentation', 'sql', 'sourceCode', 'sourceCodeLocation', 'schema', 'dataSource', 'version', 'storage', 'lifecycleStateChange', 'dataQualityMetrics', 'dataQualityAssertions', 'outputStatistics') AND NOT regexp_full_match(name, '[A-Za-z0-9]+_[A-Za-z0-9_]+')
  UNION ALL SELECT producer, 'branch_schema_url', url FROM g WHERE url LIKE '%/main/%' OR url LIKE '%/master/%'
  UNION ALL SELECT producer, 'branch_schema_url', u FROM (
    SELECT producer, CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$._schemaURL') END AS u FROM members)
    WHERE u LIKE '%/main/%' OR u LIKE '%/master/%'
  UNION ALL SELECT producer, 'schema_version', regexp_extract(url, '/spec/(\d+-\d+-\d+)/', 1) FROM g
    WHERE regexp_matches(url, '/spec/\d+-\d+-\d+/')
)
SELECT producer, finding, value, count(*) AS n FROM findings GROUP BY ALL
