-- DuckDB's names for the types of JSON values, and JSON's own.
SELECT type, if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', lower(type))
           .replace('varchar', 'string') AS kind
FROM unnest(['OBJECT', 'ARRAY', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL']) t(type)
