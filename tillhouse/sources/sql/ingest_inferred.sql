WITH types AS (
    SELECT delivery_no, source_name, column_name,
           CASE WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]{1,18} *')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *'))
                THEN 'double' ELSE 'string' END AS inferred_type
    FROM landed_columns LEFT JOIN landed_cells USING (delivery_no, source_name, column_name)
    GROUP BY ALL
),
converted AS (
    SELECT DISTINCT delivery_no, source_name,
           list({'name': column_name,
                 'text': CASE inferred_type
                         WHEN 'bigint' THEN try_cast(cell[column_name] AS BIGINT)::VARCHAR
                         WHEN 'double' THEN replace(
                             try_cast(cell[column_name] AS DOUBLE) || ' ', '-0.0 ', '0.0 ')
                         ELSE cell[column_name] END} ORDER BY column_name) AS entries
    FROM landed_rows JOIN types USING (delivery_no, source_name)
    GROUP BY delivery_no, source_name, cell
),
figures AS (
    SELECT delivery_no, source_name, entry.name AS column_name, count(*) AS n_rows,
           count(*) - count(entry.text) AS n_null, count(DISTINCT entry.text) AS n_distinct,
           min(try_cast(entry.text AS DOUBLE)) AS low, max(try_cast(entry.text AS DOUBLE)) AS high
    FROM (SELECT delivery_no, source_name, unnest(entries) AS entry FROM converted)
    GROUP BY ALL
)
SELECT delivery_no, source_name, column_name, inferred_type, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_null, 0) AS n_null, coalesce(n_distinct, 0) AS n_distinct,
       CASE WHEN inferred_type <> 'string' THEN low END AS min_value,
       CASE WHEN inferred_type <> 'string' THEN high END AS max_value
FROM types LEFT JOIN figures USING (delivery_no, source_name, column_name)
