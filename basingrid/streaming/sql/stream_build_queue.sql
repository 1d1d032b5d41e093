-- uses: resolved_orders
SELECT huc, count(*) AS n_orders, first(order_id ORDER BY placed_at, order_id) AS first_order_id,
       min(placed_at) AS queued_at
FROM resolved_orders WHERE overwrite OR huc NOT IN (SELECT huc FROM terrain_tiles) GROUP BY huc
