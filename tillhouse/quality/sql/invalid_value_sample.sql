SELECT table_name, column_name, row_number() OVER (own ORDER BY value)::INT AS position, value,
       (sum(n) OVER own)::BIGINT AS n_invalid
FROM model_values
WHERE outside AND starts_with(table_name, 'stg_')
WINDOW own AS (PARTITION BY table_name, column_name)
QUALIFY position <= 5
