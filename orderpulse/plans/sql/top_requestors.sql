-- The hundred customers with the most distinct orders.
WITH c AS (
  SELECT requestor_id, count(DISTINCT order_id) AS n FROM order_events GROUP BY requestor_id
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, requestor_id) AS INTEGER) AS rank, requestor_id, CAST(n AS BIGINT) AS total_orders_placed
FROM c ORDER BY n DESC, requestor_id LIMIT 100
