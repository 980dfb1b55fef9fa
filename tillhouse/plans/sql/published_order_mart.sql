SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM delivery_marts
WHERE delivery_no = (
    SELECT max(delivery_no) FROM delivery_steps WHERE ingests AND passes_gate AND builds
)
