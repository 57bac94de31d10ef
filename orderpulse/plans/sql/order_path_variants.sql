-- Orders per distinct status sequence, consecutive repeats collapsed.
WITH s AS (
  SELECT order_id, status, event_ts,
         lag(status) OVER (PARTITION BY order_id ORDER BY event_ts, status) AS prev
  FROM order_events
), p AS (
  SELECT order_id, list(status ORDER BY event_ts, status) AS path FROM s
  WHERE prev IS NULL OR prev <> status GROUP BY order_id
)
SELECT path, CAST(len(path) AS INTEGER) AS steps, CAST(count(*) AS BIGINT) AS orders FROM p GROUP BY path
