SELECT delivery_no, source_name, column_name, coalesce(sum(n_copies), 0)::BIGINT AS n_read,
       count(n_copies) AS n_rows, count(n_copies) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct
FROM landed_columns LEFT JOIN landed_cells USING (delivery_no, source_name, column_name)
GROUP BY ALL
