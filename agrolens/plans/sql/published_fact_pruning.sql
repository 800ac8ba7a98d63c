-- uses: clean_sales, clean_traffic, clean_customers, clean_readings
WITH facts AS (
  SELECT 'fact_sales' AS fact, date FROM clean_sales
  UNION ALL SELECT 'fact_web_traffic', date FROM clean_traffic
  UNION ALL SELECT 'fact_iot_readings', date FROM readings
  UNION ALL SELECT 'fact_support_tickets', date FROM help_tickets
)
SELECT fact, count(*) FILTER (strftime(date, '%Y-%m') = '2025-12') AS n_rows,
  min(date) FILTER (strftime(date, '%Y-%m') = '2025-12') AS first_date, max(date) FILTER (strftime(date, '%Y-%m') = '2025-12') AS last_date
FROM facts GROUP BY fact
