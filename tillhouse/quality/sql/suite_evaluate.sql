SELECT * FROM user_results
