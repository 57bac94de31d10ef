-- Earliest exact PendingAssignment per order.
SELECT order_id, min(event_ts) AS pending_ts
FROM order_events
WHERE status = 'PendingAssignment'
GROUP BY order_id
