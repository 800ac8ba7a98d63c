-- uses: clean_traffic, clean_sales, clean_customers, clean_readings
SELECT 'fact_sales' AS fact, count(*) AS rows_before, CAST(count_if(product_id = 'P03' AND division_id = 'D02') AS BIGINT) AS rows_after FROM clean_sales
UNION ALL SELECT 'fact_web_traffic', count(*), CAST(count_if(division_id = 'D02') AS BIGINT) FROM clean_traffic
UNION ALL SELECT 'fact_iot_readings', count(*), CAST(count_if(division_id = 'D02') AS BIGINT) FROM readings
UNION ALL SELECT 'fact_support_tickets', count(*), CAST(count_if(division_id = 'D02') AS BIGINT) FROM help_tickets
