-- Sets of rows equal in all six event columns.
SELECT requestor_id, order_id, partner_id, pin_code, status, event_ts, CAST(count(*) AS BIGINT) AS copies
FROM order_events GROUP BY ALL HAVING count(*) >= 2
