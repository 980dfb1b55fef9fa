SELECT delivery_no, source_name, column_name, expected_type, count(value) AS n_values,
       count(value) FILTER (NOT well_formed) AS n_malformed,
       min(value) FILTER (NOT well_formed) AS example,
       if(n_malformed > 0, 'FAIL', 'PASS') AS status
FROM (
    SELECT *,
           CASE WHEN column_name IN ('customer_id', 'product_id', 'order_id', 'item_id', 'store_id')
                THEN 'integer'
                WHEN column_name IN ('quantity', 'unit_price', 'cost') THEN 'number'
                WHEN column_name IN ('order_date', 'signup_date') THEN 'date' END AS expected_type,
           CASE expected_type
               WHEN 'integer' THEN regexp_full_match(value, '[0-9]{1,18}')
               WHEN 'number' THEN regexp_full_match(value, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
               ELSE regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                    AND value[:4] <> '0000' AND try_cast(value[:10] AS DATE) IS NOT NULL
           END AS well_formed
    FROM landed_columns LEFT JOIN landed_cells USING (delivery_no, source_name, column_name)
)
WHERE expected_type IS NOT NULL
GROUP BY delivery_no, source_name, column_name, expected_type
