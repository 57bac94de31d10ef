-- Acceptances and distinct orders per partner and day.
SELECT partner_id, CAST(event_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS acceptances,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_events WHERE status = 'Accepted' AND partner_id IS NOT NULL AND partner_id <> '' GROUP BY ALL
