-- Handoffs between consecutive accepting partners.
WITH a AS (
  SELECT DISTINCT order_id, event_ts, partner_id FROM order_events
  WHERE status = 'Accepted' AND partner_id IS NOT NULL AND partner_id <> ''
), s AS (
  SELECT order_id, lag(partner_id) OVER (PARTITION BY order_id ORDER BY event_ts, partner_id) AS from_partner_id,
         partner_id AS to_partner_id FROM a
)
SELECT from_partner_id, to_partner_id, CAST(count(*) AS BIGINT) AS handoffs, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM s WHERE from_partner_id IS NOT NULL AND from_partner_id <> to_partner_id GROUP BY ALL
