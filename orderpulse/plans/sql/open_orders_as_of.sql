-- Placed, unfinished orders at 2025-06-30 23:59:59.
WITH e AS (SELECT * FROM order_events WHERE event_ts <= TIMESTAMP '2025-06-30 23:59:59'),
o AS (SELECT order_id, min(event_ts) FILTER (WHERE status = 'PendingAssignment') AS pending_ts,
             bool_or(status IN ('Delivered', 'Cancelled', 'Returned')) AS done, max(event_ts) AS ts
      FROM e GROUP BY order_id)
SELECT o.order_id, o.pending_ts, (SELECT min(status) FROM e WHERE e.order_id = o.order_id AND e.event_ts = o.ts) AS last_status,
       CAST(date_sub('minute', o.pending_ts, TIMESTAMP '2025-06-30 23:59:59') AS BIGINT) AS minutes_open
FROM o WHERE o.pending_ts IS NOT NULL AND NOT o.done
