SELECT * FROM delivery_results
