WITH moments AS (
    SELECT DISTINCT ON (customer_id, changed_at) *, if(op = 'D', NULL, [country, segment]) AS state
    FROM customer_feed WHERE customer_id IS NOT NULL ORDER BY change_id DESC
),
turns AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, (count(state) OVER own)::INT AS version, country, segment,
       changed_at AT TIME ZONE 'UTC' AS valid_from,
       lead(changed_at AT TIME ZONE 'UTC') OVER own AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW own AS (PARTITION BY customer_id ORDER BY changed_at)
QUALIFY state IS NOT NULL
