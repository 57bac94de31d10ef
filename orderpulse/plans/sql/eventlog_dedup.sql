-- One row per distinct event, null partner as '', earliest load time.
SELECT requestor_id, order_id, coalesce(partner_id, '') AS partner_id, pin_code, status, event_ts, min(loaded_at) AS loaded_at
FROM order_events GROUP BY ALL
