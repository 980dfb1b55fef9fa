SELECT *, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
       n_both * (SELECT count(DISTINCT order_id) FROM basket_members) / (n_a * n_b) AS lift
FROM basket_pairs
WHERE n_both >= 5
