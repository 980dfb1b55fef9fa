SELECT delivery_no,
       cell[if(map_contains(cell, 'customer_id'), 'customer_id', 'id')] AS customer_id,
       cell[if(map_contains(cell, 'country'), 'country', 'region')] AS country,
       cell[if(map_contains(cell, 'signup_date'), 'signup_date', 'created_at')] AS signup_date,
       cell[if(map_contains(cell, 'segment'), 'segment', 'tier')] AS segment,
       map_contains(cell, 'id') AND NOT map_contains(cell, 'customer_id')
       OR map_contains(cell, 'region') AND NOT map_contains(cell, 'country')
       OR map_contains(cell, 'created_at') AND NOT map_contains(cell, 'signup_date')
       OR map_contains(cell, 'tier') AND NOT map_contains(cell, 'segment') AS remapped
FROM landed_rows
WHERE source_name = 'customers'
