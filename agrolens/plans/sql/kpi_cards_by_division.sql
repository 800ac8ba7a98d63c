-- uses: clean_customers, clean_readings, clean_sales, clean_traffic
WITH spine AS (SELECT DISTINCT division_name FROM division_ref),
s AS (SELECT division_name, CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS total_revenue_bdt, sum(quantity) AS units_sold FROM clean_sales GROUP BY 1),
t AS (SELECT division_name, sum(sessions) AS s, sum(conversions) AS c FROM clean_traffic GROUP BY 1),
latest AS (SELECT max(strftime(date, '%Y-%m')) AS latest_month FROM clean_sales WHERE date IS NOT NULL),
tm AS (SELECT strftime(date, '%Y-%m') AS year_month, division_name, count(DISTINCT device_id) AS n FROM readings GROUP BY 1, 2),
d AS (SELECT division_name, sum(n) AS devices FROM tm, latest WHERE tm.year_month = latest.latest_month GROUP BY 1),
k AS (SELECT division_name, avg(csat_score) AS avg_csat FROM help_tickets GROUP BY 1)
SELECT sp.division_name, s.total_revenue_bdt, s.units_sold,
  CAST(t.c AS DOUBLE) / nullif(CAST(t.s AS DOUBLE), 0) * 100 AS conversion_rate_pct,
  CAST(t.s AS BIGINT) AS total_sessions, CAST(coalesce(d.devices, 0) AS BIGINT) AS active_devices, k.avg_csat
FROM spine sp LEFT JOIN s USING (division_name) LEFT JOIN t USING (division_name) LEFT JOIN d USING (division_name) LEFT JOIN k USING (division_name)
