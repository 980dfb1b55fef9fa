SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null, count(value) AS n_distinct,
       min(value) AS min_text, max(value) AS max_text
FROM (SELECT 'stg_' || source_name AS table_name, unnest(required) AS column_name
      FROM required_columns)
LEFT JOIN model_values USING (table_name, column_name)
GROUP BY ALL
