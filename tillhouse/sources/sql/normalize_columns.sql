SELECT h.*, count(cells[h.position]) AS n_values
FROM (
    SELECT file_id, delivery_no, source_name, generate_subscripts(names, 1)::INT AS position,
           unnest(names) AS column_name
    FROM file_headers
) h
LEFT JOIN (SELECT file_id, cells FROM judged_lines WHERE reason IS NULL) USING (file_id)
GROUP BY ALL
