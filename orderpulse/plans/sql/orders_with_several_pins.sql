-- Orders whose events carry two or more distinct PINs.
SELECT order_id, CAST(count(DISTINCT pin_code) AS BIGINT) AS pin_count,
       list_sort(list(DISTINCT pin_code) FILTER (WHERE pin_code IS NOT NULL)) AS pins, min(pin_code) AS chosen_pin
FROM order_events GROUP BY order_id HAVING count(DISTINCT pin_code) >= 2
