-- Orders with two or more partners, and the final partner.
WITH partnered AS (
  SELECT order_id, partner_id, event_ts FROM order_events WHERE partner_id IS NOT NULL AND partner_id <> ''
), final AS (
  SELECT order_id, min(partner_id) AS partner_id FROM partnered p
  WHERE event_ts = (SELECT max(event_ts) FROM partnered q WHERE q.order_id = p.order_id) GROUP BY order_id
)
SELECT p.order_id, CAST(count(DISTINCT p.partner_id) AS BIGINT) AS partner_count,
       list_sort(list(DISTINCT p.partner_id)) AS partners, any_value(f.partner_id) AS final_partner_id
FROM partnered p JOIN final f ON f.order_id = p.order_id
GROUP BY p.order_id HAVING count(DISTINCT p.partner_id) >= 2
