-- uses: clean_sales, clean_traffic, clean_customers, clean_readings
WITH chosen AS (SELECT customer_id FROM customer_dim WHERE customer_segment = 'Medium (2-5 acre)'),
months AS (SELECT unnest(['2025-12', '2026-01', '2026-02']) AS year_month),
s AS (
  SELECT strftime(date, '%Y-%m') AS year_month, division_id, sum(total_amount_bdt) AS revenue, count(*) AS orders, sum(quantity) AS units
  FROM clean_sales WHERE date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28' AND customer_id IN (FROM chosen) GROUP BY 1, 2
),
t AS (
  SELECT strftime(date, '%Y-%m') AS year_month, division_id, sum(sessions) AS sessions, sum(conversions) AS conversions
  FROM clean_traffic WHERE date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28' GROUP BY 1, 2
),
r AS (
  SELECT strftime(date, '%Y-%m') AS year_month, division_id, count(DISTINCT device_id) AS devices, avg(CAST(alert_flag AS INT)) * 100 AS alert_rate
  FROM readings WHERE date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28' AND customer_id IN (FROM chosen) GROUP BY 1, 2
),
h AS (
  SELECT strftime(date, '%Y-%m') AS year_month, division_id, count(*) AS tickets, avg(resolution_time_hrs) AS hrs, avg(csat_score) AS csat
  FROM help_tickets WHERE date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28' AND customer_id IN (FROM chosen) GROUP BY 1, 2
)
SELECT m.year_month, d.division_id, d.division_name, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue_bdt, coalesce(s.orders, 0) AS orders,
  coalesce(s.units, 0) AS devices_sold, CAST(coalesce(t.sessions, 0) AS BIGINT) AS sessions,
  CAST(t.conversions AS DOUBLE) / t.sessions * 100 AS conversion_rate_pct, coalesce(r.devices, 0) AS active_devices, r.alert_rate AS alert_rate_pct,
  coalesce(h.tickets, 0) AS tickets, h.hrs AS avg_resolution_hrs, h.csat AS avg_csat
FROM months m CROSS JOIN division_ref d
LEFT JOIN s ON s.year_month = m.year_month AND s.division_id = d.division_id
LEFT JOIN t ON t.year_month = m.year_month AND t.division_id = d.division_id
LEFT JOIN r ON r.year_month = m.year_month AND r.division_id = d.division_id
LEFT JOIN h ON h.year_month = m.year_month AND h.division_id = d.division_id
