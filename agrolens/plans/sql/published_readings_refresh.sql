-- uses: clean_customers, clean_readings
WITH early AS (SELECT DISTINCT reading_id FROM sensor_readings WHERE ingest_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00')
SELECT strftime(r.date, '%Y-%m') AS year_month, count(e.reading_id) AS rows_before, count(*) - count(e.reading_id) AS rows_added,
  count(*) AS rows_after, count(*) FILTER (r.alert_flag) AS alert_readings
FROM readings r LEFT JOIN early e ON e.reading_id = r.reading_id GROUP BY 1
