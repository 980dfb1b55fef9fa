WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM basket_pairs
    WHERE n_both >= 3 AND n_both * 100 >= 8 * (n_a + n_b - n_both)
),
reached AS (
    SELECT DISTINCT product_id, product_id AS origin FROM basket_members
    UNION
    SELECT other, origin FROM reached JOIN links ON one = product_id WHERE origin < other
)
SELECT product_id, min(origin) AS family_id,
       count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
