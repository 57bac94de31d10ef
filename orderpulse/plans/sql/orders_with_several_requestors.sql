-- Orders logged under two or more customers.
SELECT order_id, list_sort(list(DISTINCT requestor_id)) AS requestor_ids, CAST(count(*) AS BIGINT) AS events
FROM order_events GROUP BY order_id HAVING count(DISTINCT requestor_id) >= 2
