-- uses: clean_customers, clean_readings, clean_sales, clean_traffic
WITH spine AS (SELECT DISTINCT division_name FROM division_ref),
s AS (SELECT division_name, sum(total_amount_bdt) AS revenue_bdt, count(*) AS orders FROM clean_sales GROUP BY 1),
t AS (SELECT division_name, sum(sessions) AS sessions, sum(conversions) AS conversions FROM clean_traffic GROUP BY 1),
tm AS (SELECT strftime(date, '%Y-%m') AS year_month, division_name, count(DISTINCT device_id) AS active_devices,
         round_even(CAST(count_if(alert_flag) AS DOUBLE) / count(*) * 100, 2) AS alert_rate_pct
       FROM readings GROUP BY 1, 2),
latest AS (SELECT max(strftime(date, '%Y-%m')) AS latest_month FROM clean_sales WHERE date IS NOT NULL),
dl AS (SELECT division_name, sum(active_devices) AS devices_latest_month FROM tm, latest WHERE tm.year_month = latest.latest_month GROUP BY 1),
al AS (SELECT division_name, avg(alert_rate_pct) AS alert_rate_pct FROM tm GROUP BY 1)
SELECT sp.division_name,
  CAST(coalesce(s.revenue_bdt, 0) AS DECIMAL(28,2)) AS revenue_bdt,
  CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(t.sessions, 0) AS BIGINT) AS sessions,
  CAST(coalesce(t.conversions, 0) AS BIGINT) AS conversions,
  coalesce(CAST(t.conversions AS DOUBLE) / nullif(CAST(t.sessions AS DOUBLE), 0) * 100, 0) AS conversion_rate_pct,
  CAST(coalesce(dl.devices_latest_month, 0) AS BIGINT) AS devices_latest_month,
  coalesce(al.alert_rate_pct, 0) AS alert_rate_pct
FROM spine sp LEFT JOIN s USING (division_name) LEFT JOIN t USING (division_name) LEFT JOIN dl USING (division_name) LEFT JOIN al USING (division_name)
