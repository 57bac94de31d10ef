-- Counts of each status directly followed by another within an order.
WITH s AS (
  SELECT order_id, status AS from_status,
         lead(status) OVER (PARTITION BY order_id ORDER BY event_ts, status) AS to_status
  FROM order_events
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM s WHERE to_status IS NOT NULL GROUP BY ALL
