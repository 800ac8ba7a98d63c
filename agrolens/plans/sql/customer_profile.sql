-- uses: clean_sales, clean_customers, clean_readings
WITH s AS (SELECT customer_id, count(*) AS orders, sum(total_amount_bdt) AS revenue FROM clean_sales GROUP BY 1),
d AS (
  SELECT customer_id, device_model FROM clean_sales
  WHERE date IS NOT NULL AND product_id IN (SELECT product_id FROM device_models WHERE category <> 'Entry IoT Sensor')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1
),
r AS (SELECT customer_id, count(*) AS n, count(*) FILTER (alert_flag) AS alerts, max(date) AS last FROM readings GROUP BY 1),
t AS (SELECT customer_id, count(*) AS n, count(*) FILTER (status IS DISTINCT FROM 'Resolved') AS unresolved, avg(csat_score) AS csat FROM help_tickets GROUP BY 1)
SELECT c.customer_id, c.division_name, c.customer_segment, coalesce(s.orders, 0) AS orders, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue_bdt,
  d.device_model AS deployed_model, coalesce(r.n, 0) AS readings, coalesce(r.alerts, 0) AS alert_readings, r.last AS last_reading_date,
  coalesce(t.n, 0) AS tickets, coalesce(t.unresolved, 0) AS unresolved_tickets, t.csat AS avg_csat
FROM customer_dim c LEFT JOIN s USING (customer_id) LEFT JOIN d USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN t USING (customer_id)
