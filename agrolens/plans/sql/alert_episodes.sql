-- uses: clean_customers, clean_readings
WITH r AS (
  SELECT a.reading_id, a.device_id, a.reading_ts, a.alert_type, row_number() OVER w AS place,
    lead(a.reading_ts) OVER w AS next_ts, row_number() OVER w - row_number() OVER (PARTITION BY a.device_id, a.alert_type ORDER BY a.reading_ts, a.reading_id) AS island
  FROM r_alerts a WINDOW w AS (PARTITION BY a.device_id ORDER BY a.reading_ts, a.reading_id)
)
SELECT arg_min(reading_id, place) AS first_reading_id, device_id, alert_type, timezone('UTC', min(reading_ts)) AS started_at, timezone('UTC', max(reading_ts)) AS last_alert_at,
  timezone('UTC', (max({'place': place, 'next': next_ts})).next) AS ended_at, count(*) AS readings
FROM r WHERE alert_type <> 'None' GROUP BY device_id, alert_type, island
