SELECT * EXCLUDE (suite) FROM model_results WHERE suite = 'staging' AND kind = 'duplicate'
