-- warehouse_table_schemas: the expected result, as DuckDB SQL over the tables registered as views
SELECT json_extract_string(tableReference, '$.projectId') || '.' || json_extract_string(tableReference, '$.datasetId')
         || '.' || json_extract_string(tableReference, '$.tableId') AS "table",
       coalesce(json_type(schema) = 'OBJECT', false) AS has_schema,
       coalesce((SELECT list({'name': json_extract_string(x.value, '$.name'), 'type': json_extract_string(x.value, '$.type'),
                             'description': json_extract_string(x.value, '$.description')} ORDER BY CAST(x.key AS INTEGER))
                 FROM json_each(schema, '$.fields') x), []) AS fields
FROM bq_tables
