SELECT delivery_no, source_name, coalesce(n_files, 0) AS n_files,
       coalesce(array_to_string(list_sort(absent), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(unexpected), ','), '') AS extra_columns,
       if(len(absent) > 0, 'FAIL', 'PASS') AS status
FROM (
    SELECT *,
           [name FOR name IN required IF name NOT IN coalesce(column_names, [])] AS absent,
           [name FOR name IN column_names IF name NOT IN required] AS unexpected
    FROM (SELECT DISTINCT delivery_no FROM delivery_files)
    JOIN required_columns ON true
    LEFT JOIN landed_tables USING (delivery_no, source_name)
)
