SELECT table_name[5:] AS table_name, observed::BIGINT AS n_written, observed::BIGINT AS n_stored
FROM model_results
WHERE suite = 'staging' AND kind = 'row_count'
