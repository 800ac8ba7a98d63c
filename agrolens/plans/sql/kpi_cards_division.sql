-- uses: clean_customers, clean_readings, clean_sales, clean_traffic
WITH latest AS (SELECT max(strftime(date, '%Y-%m')) AS latest_month FROM clean_sales)
SELECT latest_month,
  (SELECT CAST(coalesce(sum(total_amount_bdt), 0) AS DECIMAL(28,2)) FROM clean_sales WHERE division_name = 'Norhaven') AS total_revenue_bdt,
  (SELECT coalesce(sum(quantity), 0) FROM clean_sales WHERE division_name = 'Norhaven') AS units_sold,
  (SELECT sum(conversions) / nullif(sum(sessions), 0) * 100 FROM clean_traffic WHERE division_name = 'Norhaven') AS conversion_rate_pct,
  (SELECT CAST(coalesce(sum(sessions), 0) AS BIGINT) FROM clean_traffic WHERE division_name = 'Norhaven') AS total_sessions,
  (SELECT count(DISTINCT device_id) FROM readings WHERE division_name = 'Norhaven' AND strftime(date, '%Y-%m') = latest_month) AS active_devices,
  (SELECT avg(csat_score) FROM help_tickets WHERE division_name = 'Norhaven') AS avg_csat
FROM latest
