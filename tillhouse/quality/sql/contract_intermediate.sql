SELECT * EXCLUDE (suite) FROM model_results WHERE suite = 'intermediate'
