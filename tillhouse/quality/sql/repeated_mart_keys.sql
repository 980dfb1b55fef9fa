SELECT table_name, column_name, value, n AS n_records
FROM model_values JOIN shop_rules USING (table_name, column_name)
WHERE kind = 'unique' AND value IS NOT NULL AND n > 1
