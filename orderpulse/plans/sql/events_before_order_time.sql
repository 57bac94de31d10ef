-- Events stamped before their order's earliest PendingAssignment.
WITH pending AS (
  SELECT order_id, min(event_ts) AS pending_ts FROM order_events
  WHERE status = 'PendingAssignment' GROUP BY order_id
)
SELECT e.order_id, e.status, e.event_ts, p.pending_ts,
       CAST(date_sub('minute', e.event_ts, p.pending_ts) AS BIGINT) AS minutes_before
FROM order_events e JOIN pending p ON p.order_id = e.order_id WHERE e.event_ts < p.pending_ts
