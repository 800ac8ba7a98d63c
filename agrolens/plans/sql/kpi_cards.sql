-- uses: clean_customers, clean_readings, clean_sales, clean_traffic
WITH latest AS (SELECT max(strftime(date, '%Y-%m')) AS latest_month FROM clean_sales WHERE date IS NOT NULL),
tm AS (SELECT strftime(date, '%Y-%m') AS year_month, division_name, count(DISTINCT device_id) AS active_devices FROM readings GROUP BY 1, 2)
SELECT
  (SELECT CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) FROM clean_sales) AS total_revenue_bdt,
  (SELECT sum(quantity) FROM clean_sales) AS units_sold,
  (SELECT CAST(sum(conversions) AS DOUBLE) / nullif(CAST(sum(sessions) AS DOUBLE), 0) * 100 FROM clean_traffic) AS conversion_rate_pct,
  (SELECT CAST(sum(sessions) AS BIGINT) FROM clean_traffic) AS total_sessions,
  (SELECT CAST(coalesce(sum(active_devices), 0) AS BIGINT) FROM tm, latest WHERE tm.year_month = latest.latest_month) AS active_devices,
  (SELECT avg(csat_score) FROM help_tickets) AS avg_csat
