-- Orders with a PendingAssignment or Accepted event strictly after their first
-- Delivered or Cancelled event (ties at one instant name the smaller status).
WITH closes AS (
  SELECT order_id, event_ts AS closed_ts, min(status) AS closed_status
  FROM order_events e
  WHERE status IN ('Delivered', 'Cancelled')
    AND event_ts = (SELECT min(event_ts) FROM order_events c
                    WHERE c.order_id = e.order_id AND c.status IN ('Delivered', 'Cancelled'))
  GROUP BY order_id, event_ts
)
SELECT c.order_id, c.closed_ts, c.closed_status,
       count(*) AS reopen_events, min(r.event_ts) AS first_reopen_ts
FROM closes c
JOIN order_events r ON r.order_id = c.order_id
 AND r.status IN ('PendingAssignment', 'Accepted') AND r.event_ts > c.closed_ts
GROUP BY c.order_id, c.closed_ts, c.closed_status
