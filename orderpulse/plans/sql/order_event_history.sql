-- Each order's events as a list sorted by time, status, partner, PIN and requestor.
SELECT order_id, CAST(count(*) AS BIGINT) AS event_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       list({'event_ts': event_ts, 'status': status, 'partner_id': partner_id, 'pin_code': pin_code, 'requestor_id': requestor_id}
            ORDER BY event_ts NULLS FIRST, status NULLS FIRST, partner_id NULLS FIRST, pin_code NULLS FIRST, requestor_id NULLS FIRST) AS events
FROM order_events GROUP BY order_id
