-- uses: clean_customers, clean_readings, clean_sales, clean_traffic
WITH months AS (SELECT DISTINCT strftime(date, '%Y-%m') AS year_month FROM clean_sales WHERE date IS NOT NULL),
s AS (SELECT strftime(date, '%Y-%m') AS year_month, sum(total_amount_bdt) AS revenue_bdt, count(*) AS orders FROM clean_sales WHERE date IS NOT NULL GROUP BY 1),
t AS (SELECT strftime(date, '%Y-%m') AS year_month, sum(sessions) AS sessions, sum(conversions) AS conversions FROM clean_traffic GROUP BY 1),
d AS (SELECT year_month, sum(n) AS active_devices FROM (
        SELECT strftime(date, '%Y-%m') AS year_month, division_name, count(DISTINCT device_id) AS n FROM readings GROUP BY 1, 2) GROUP BY 1),
k AS (SELECT strftime(date, '%Y-%m') AS year_month, avg(csat_score) AS avg_csat FROM help_tickets GROUP BY 1)
SELECT m.year_month,
  CAST(coalesce(s.revenue_bdt, 0) AS DECIMAL(28,2)) AS revenue_bdt,
  CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(t.sessions, 0) AS BIGINT) AS sessions,
  CAST(coalesce(t.conversions, 0) AS BIGINT) AS conversions,
  coalesce(CAST(t.conversions AS DOUBLE) / nullif(CAST(t.sessions AS DOUBLE), 0) * 100, 0) AS conversion_rate_pct,
  CAST(coalesce(d.active_devices, 0) AS BIGINT) AS active_devices,
  coalesce(k.avg_csat, 0) AS avg_csat
FROM months m LEFT JOIN s USING (year_month) LEFT JOIN t USING (year_month) LEFT JOIN d USING (year_month) LEFT JOIN k USING (year_month)
