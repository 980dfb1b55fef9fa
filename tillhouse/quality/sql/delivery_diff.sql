WITH usable AS (
    SELECT delivery_no, source_name, required,
           lag(delivery_no) OVER (PARTITION BY source_name ORDER BY delivery_no) AS previous_no
    FROM landed_tables JOIN required_columns USING (source_name)
    WHERE list_has_all(column_names, required)
),
contents AS (
    SELECT delivery_no AS found_in, source_name, cell[required[1]] AS row_id,
           list_sort(list(DISTINCT [cell[name] FOR name IN required])) AS content
    FROM landed_rows JOIN usable USING (delivery_no, source_name)
    WHERE row_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT delivery_no, source_name, row_id, previous_no,
           any_value(content) FILTER (found_in = delivery_no) AS newer,
           any_value(content) FILTER (found_in = previous_no) AS older
    FROM usable JOIN contents USING (source_name)
    WHERE previous_no IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (newer, older),
       CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM compared
WHERE newer IS DISTINCT FROM older
