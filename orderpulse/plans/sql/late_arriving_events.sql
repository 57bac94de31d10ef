-- Rows, late rows, largest delay and late orders per load day.
SELECT CAST(loaded_at AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE loaded_at > event_ts + INTERVAL 1 HOUR) AS BIGINT) AS late_rows,
       CAST(max(date_sub('minute', event_ts, loaded_at)) AS BIGINT) AS max_delay_minutes,
       CAST(count(DISTINCT order_id) FILTER (WHERE loaded_at > event_ts + INTERVAL 1 HOUR) AS BIGINT) AS late_orders
FROM order_events GROUP BY 1
