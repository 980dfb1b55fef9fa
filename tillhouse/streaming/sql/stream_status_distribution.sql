SELECT store_id, status, count(*) AS nb_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM latest_order_changes
WHERE op <> 'D'
GROUP BY store_id, status
