-- Stored report keys that repeat or hold a null.
SELECT pin_code, partner_id, order_month, order_year, CAST(count(*) AS BIGINT) AS rows
FROM stored_delivery_stats GROUP BY ALL
HAVING count(*) > 1 OR pin_code IS NULL OR partner_id IS NULL OR order_month IS NULL OR order_year IS NULL
