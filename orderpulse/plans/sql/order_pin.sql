-- Smallest non-null PIN per order, over all of its events.
SELECT order_id, min(pin_code) AS pin_code
FROM order_events
GROUP BY order_id
