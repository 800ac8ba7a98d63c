-- uses: clean_traffic, clean_sales, clean_customers
SELECT dataset, metric, CAST(value AS BIGINT) AS value, CAST(unresolved AS BIGINT) AS unresolved FROM (
  SELECT 'web_traffic_export' AS dataset, 'rows_before' AS metric, (SELECT count(*) FROM traffic_export) AS value, CAST(NULL AS BIGINT) AS unresolved
  UNION ALL SELECT 'web_traffic_export', 'duplicate_rows_removed', (SELECT count(*) FROM traffic_export) - (SELECT count(*) FROM clean_traffic), NULL
  UNION ALL SELECT 'web_traffic_export', 'non_numeric_conversions_fixed', count_if(conv_fixed), count_if(conv_fixed AND conversions IS NULL) FROM clean_traffic
  UNION ALL SELECT 'web_traffic_export', 'missing_bounce_rate_pct_imputed_by_division_median', count_if(bounce_missing), count_if(bounce_missing AND bounce_rate_pct IS NULL) FROM clean_traffic
  UNION ALL SELECT 'web_traffic_export', 'missing_avg_session_duration_sec_imputed_by_division_median', count_if(duration_missing), count_if(duration_missing AND avg_session_duration_sec IS NULL) FROM clean_traffic
  UNION ALL SELECT 'web_traffic_export', 'rows_after', count(*), NULL FROM clean_traffic
  UNION ALL SELECT 'sales_export', 'rows_before', count(*), NULL FROM device_orders
  UNION ALL SELECT 'sales_export', 'mixed_date_formats_standardized', count_if(has_slash), count_if(has_slash AND date IS NULL) FROM clean_sales
  UNION ALL SELECT 'sales_export', 'invalid_negative_quantity_fixed', count_if(negative_quantity), count_if(negative_quantity AND quantity IS NULL) FROM clean_sales
  UNION ALL SELECT 'sales_export', 'rows_after', count(*), NULL FROM clean_sales
  UNION ALL SELECT 'customers_export', 'rows_before', count(*), NULL FROM farmers
  UNION ALL SELECT 'customers_export', 'missing_division_imputed_via_district_lookup', count_if(division_missing), count_if(division_missing AND division_name IS NULL) FROM clean_customers
  UNION ALL SELECT 'customers_export', 'rows_after', count(*), NULL FROM clean_customers
)
