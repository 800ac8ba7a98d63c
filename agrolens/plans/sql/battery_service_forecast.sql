WITH r AS (
  SELECT DISTINCT reading_id, device_id, reading_ts, battery_pct, epoch_us(reading_ts) / 86400000000.0 - 20089 AS t
  FROM sensor_readings WHERE battery_pct IS NOT NULL
),
f AS (
  SELECT device_id, count(*) AS readings, max(reading_ts) AS last, max(t) AS last_t,
    CASE WHEN min(t) < max(t) THEN -regr_slope(battery_pct, t) END AS drain, avg(battery_pct) AS b, avg(t) AS m
  FROM r GROUP BY device_id
)
SELECT device_id, readings, CAST(timezone('UTC', last) AS DATE) AS last_reading_date, drain AS drain_pct_per_day,
  CASE WHEN drain IS NULL THEN NULL WHEN b - drain * (last_t - m) <= 15 THEN 0 WHEN drain < 0.001 THEN NULL
    ELSE (b - drain * (last_t - m) - 15) / drain END AS days_until_low
FROM f
