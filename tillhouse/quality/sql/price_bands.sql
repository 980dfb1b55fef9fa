WITH RECURSIVE kept AS (
    SELECT product_id, (unit_price::DECIMAL(28, 2) * 100)::HUGEINT AS cents, 0 AS n_rounds,
           count(*) OVER (PARTITION BY product_id) AS n_prices
    FROM stg_order_items WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    UNION ALL
    SELECT product_id, cents, n_rounds + 1, n_prices
    FROM (
        SELECT *, (n * cents - total) * (n * cents - total) * (n - 1)
                  > 9 * n * (n * squares - total * total) AS outlier
        FROM (
            SELECT *, count(*) OVER own AS n, sum(cents) OVER own AS total,
                   sum(cents * cents) OVER own AS squares
            FROM kept WINDOW own AS (PARTITION BY product_id)
        )
    )
    QUALIFY bool_or(outlier) OVER (PARTITION BY product_id) AND NOT outlier
)
SELECT product_id, n_prices, count(*) AS n_kept, sum(cents) / count(*) / 100 AS mean_price,
       min(cents) / 100 AS low_price, max(cents) / 100 AS high_price, n_rounds
FROM kept
GROUP BY product_id, n_prices, n_rounds
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY product_id)
