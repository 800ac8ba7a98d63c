-- uses: clean_sales, clean_traffic, clean_customers, clean_readings, clean_calendar
SELECT 'dim_date' AS dimension, 'fact_sales' AS fact, 'date' AS key_column, count(*) AS fact_rows, count(*) - count(date) AS null_keys,
  count(*) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_rows,
  count(DISTINCT date) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT date FROM calendar WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS repeated_dimension_keys FROM clean_sales
UNION ALL SELECT 'dim_date' AS dimension, 'fact_web_traffic' AS fact, 'date' AS key_column, count(*) AS fact_rows, count(*) - count(date) AS null_keys,
  count(*) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_rows,
  count(DISTINCT date) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT date FROM calendar WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS repeated_dimension_keys FROM clean_traffic
UNION ALL SELECT 'dim_date' AS dimension, 'fact_iot_readings' AS fact, 'date' AS key_column, count(*) AS fact_rows, count(*) - count(date) AS null_keys,
  count(*) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_rows,
  count(DISTINCT date) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT date FROM calendar WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS repeated_dimension_keys FROM readings
UNION ALL SELECT 'dim_date' AS dimension, 'fact_support_tickets' AS fact, 'date' AS key_column, count(*) AS fact_rows, count(*) - count(date) AS null_keys,
  count(*) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_rows,
  count(DISTINCT date) FILTER (date NOT IN (SELECT date FROM calendar WHERE date IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT date FROM calendar WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS repeated_dimension_keys FROM help_tickets
UNION ALL SELECT 'dim_division' AS dimension, 'fact_sales' AS fact, 'division_id' AS key_column, count(*) AS fact_rows, count(*) - count(division_id) AS null_keys,
  count(*) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT division_id) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL GROUP BY division_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM clean_sales
UNION ALL SELECT 'dim_division' AS dimension, 'fact_web_traffic' AS fact, 'division_id' AS key_column, count(*) AS fact_rows, count(*) - count(division_id) AS null_keys,
  count(*) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT division_id) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL GROUP BY division_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM clean_traffic
UNION ALL SELECT 'dim_division' AS dimension, 'fact_iot_readings' AS fact, 'division_id' AS key_column, count(*) AS fact_rows, count(*) - count(division_id) AS null_keys,
  count(*) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT division_id) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL GROUP BY division_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM readings
UNION ALL SELECT 'dim_division' AS dimension, 'fact_support_tickets' AS fact, 'division_id' AS key_column, count(*) AS fact_rows, count(*) - count(division_id) AS null_keys,
  count(*) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT division_id) FILTER (division_id NOT IN (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT division_id FROM division_ref WHERE division_id IS NOT NULL GROUP BY division_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM help_tickets
UNION ALL SELECT 'dim_product' AS dimension, 'fact_sales' AS fact, 'product_id' AS key_column, count(*) AS fact_rows, count(*) - count(product_id) AS null_keys,
  count(*) FILTER (product_id NOT IN (SELECT product_id FROM device_models WHERE product_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT product_id) FILTER (product_id NOT IN (SELECT product_id FROM device_models WHERE product_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT product_id FROM device_models WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM clean_sales
UNION ALL SELECT 'dim_customer' AS dimension, 'fact_sales' AS fact, 'customer_id' AS key_column, count(*) AS fact_rows, count(*) - count(customer_id) AS null_keys,
  count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM clean_sales
UNION ALL SELECT 'dim_customer' AS dimension, 'fact_iot_readings' AS fact, 'customer_id' AS key_column, count(*) AS fact_rows, count(*) - count(customer_id) AS null_keys,
  count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM readings
UNION ALL SELECT 'dim_customer' AS dimension, 'fact_support_tickets' AS fact, 'customer_id' AS key_column, count(*) AS fact_rows, count(*) - count(customer_id) AS null_keys,
  count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS orphan_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_dimension_keys FROM help_tickets
