-- Orders with no exact PendingAssignment event.
SELECT order_id, CAST(count(*) AS BIGINT) AS events, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, CAST(count(DISTINCT requestor_id) AS BIGINT) AS requestors
FROM order_events GROUP BY order_id
HAVING count(*) FILTER (WHERE status = 'PendingAssignment') = 0
