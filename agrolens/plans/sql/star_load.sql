-- uses: clean_traffic, clean_sales, clean_customers, clean_readings, clean_calendar
SELECT * FROM (
  SELECT 'dim_date' AS "table", count(*) AS n_rows, CAST(11 AS BIGINT) AS n_cols FROM calendar
  UNION ALL SELECT 'dim_division', count(*), 6 FROM division_ref
  UNION ALL SELECT 'dim_district', count(*), 4 FROM district_ref
  UNION ALL SELECT 'dim_product', count(*), 5 FROM device_models
  UNION ALL SELECT 'dim_customer', count(*), 10 FROM customer_dim
  UNION ALL SELECT 'fact_sales', count(*), 14 FROM clean_sales
  UNION ALL SELECT 'fact_web_traffic', count(*), 13 FROM clean_traffic
  UNION ALL SELECT 'fact_iot_readings', count(*), 18 FROM readings
  UNION ALL SELECT 'fact_support_tickets', count(*), 10 FROM help_tickets
  UNION ALL SELECT 'stakeholder_gap_analysis', count(*), 7 FROM stakeholder_log
)
