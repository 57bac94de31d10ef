-- Per partner and day: gaps between a freeing event (Delivered, Returned, Cancelled)
-- and the partner's very next step when that is the acceptance of another order the same day.
WITH steps AS (
  SELECT DISTINCT partner_id, event_ts, CASE WHEN status = 'Accepted' THEN 1 ELSE 0 END AS kind, order_id
  FROM order_events
  WHERE partner_id IS NOT NULL AND partner_id <> ''
    AND status IN ('Accepted', 'Delivered', 'Returned', 'Cancelled')
), seq AS (
  SELECT partner_id, event_ts, kind, order_id,
         lead(event_ts) OVER w AS next_ts, lead(kind) OVER w AS next_kind, lead(order_id) OVER w AS next_order
  FROM steps
  WINDOW w AS (PARTITION BY partner_id ORDER BY event_ts, kind, order_id)
), gaps AS (
  SELECT partner_id, CAST(event_ts AS DATE) AS day, epoch_us(next_ts) - epoch_us(event_ts) AS us
  FROM seq
  WHERE kind = 0 AND next_kind = 1 AND next_order <> order_id
    AND CAST(next_ts AS DATE) = CAST(event_ts AS DATE)
)
SELECT partner_id, day, count(*) AS idle_gaps,
       CAST(((200 * sum(us) + 60000000 * count(*)) // (120000000 * count(*))) * 0.01 AS DECIMAL(12,2)) AS avg_idle_minutes,
       CAST(((200 * max(us) + 60000000) // 120000000) * 0.01 AS DECIMAL(12,2)) AS max_idle_minutes
FROM gaps
GROUP BY partner_id, day
