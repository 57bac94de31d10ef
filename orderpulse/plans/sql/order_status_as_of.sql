-- Each order's latest status at 2025-06-30 23:59:59.
WITH e AS (SELECT * FROM order_events WHERE event_ts <= TIMESTAMP '2025-06-30 23:59:59'),
last AS (SELECT order_id, max(event_ts) AS ts FROM e GROUP BY order_id),
partnered AS (SELECT * FROM e WHERE partner_id IS NOT NULL AND partner_id <> ''),
fp AS (SELECT order_id, min(partner_id) AS partner_id FROM partnered p
       WHERE event_ts = (SELECT max(event_ts) FROM partnered q WHERE q.order_id = p.order_id) GROUP BY order_id)
SELECT l.order_id, (SELECT min(status) FROM e WHERE e.order_id = l.order_id AND e.event_ts = l.ts) AS status,
       l.ts AS status_ts, coalesce(fp.partner_id, '') AS partner_id
FROM last l LEFT JOIN fp ON fp.order_id = l.order_id
