-- uses: clean_traffic, clean_sales, clean_customers, clean_readings
SELECT * FROM (
  SELECT 'fact_sales' AS dataset, count(*) AS n_rows,
    CAST(count(DISTINCT strftime(date, '%Y-%m')) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_partitions FROM clean_sales
  UNION ALL SELECT 'fact_web_traffic', count(*), CAST(count(DISTINCT strftime(date, '%Y-%m')) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM clean_traffic
  UNION ALL SELECT 'fact_iot_readings', count(*), CAST(count(DISTINCT strftime(date, '%Y-%m')) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM readings
  UNION ALL SELECT 'fact_support_tickets', count(*), CAST(count(DISTINCT strftime(date, '%Y-%m')) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM help_tickets
  UNION ALL SELECT 'monthly_trend', count(DISTINCT strftime(date, '%Y-%m')), 1 FROM clean_sales WHERE date IS NOT NULL
  UNION ALL SELECT 'division_summary', count(DISTINCT division_name), 1 FROM division_ref
  UNION ALL SELECT 'product_summary', count(DISTINCT device_model), 1 FROM device_models
  UNION ALL SELECT 'ticket_summary', count(*), 1 FROM (SELECT DISTINCT category FROM help_tickets)
  UNION ALL SELECT 'channel_summary', count(*), 1 FROM (SELECT DISTINCT channel FROM clean_traffic)
  UNION ALL SELECT 'top_districts', least(10, count(*)), 1 FROM (SELECT DISTINCT district_name, division_name FROM clean_sales)
  UNION ALL SELECT 'telemetry_monthly', count(*), 1 FROM (SELECT DISTINCT strftime(date, '%Y-%m'), division_name FROM readings)
)
