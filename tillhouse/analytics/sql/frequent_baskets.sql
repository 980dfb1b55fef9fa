WITH RECURSIVE held AS (
    SELECT order_id, [product_id] AS products, product_id AS last_product, 0::BIGINT AS n_baskets
    FROM basket_members
    UNION ALL
    SELECT h.order_id, list_append(products, product_b), product_b,
           count(*) OVER (PARTITION BY products, product_b) AS n_holding
    FROM held h
    JOIN basket_pairs ON product_a = last_product AND n_both >= 10
    JOIN basket_members m ON m.order_id = h.order_id AND m.product_id = product_b
    WHERE len(products) < 4
    QUALIFY n_holding >= 10
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       n_baskets, n_baskets / (SELECT count(DISTINCT order_id) FROM basket_members) AS support
FROM held
WHERE len(products) > 1
