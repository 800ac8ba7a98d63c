-- uses: clean_sales, clean_customers
WITH s AS (
  SELECT strftime(o.date, '%Y-%m') AS year_month, o.division_name, o.device_model, c.customer_segment, c.acquisition_channel,
    o.total_amount_bdt, o.quantity, o.customer_id
  FROM clean_sales o LEFT JOIN customer_dim c ON o.customer_id = c.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(division_name) = 0 THEN 'division_name' END,
    CASE WHEN grouping(device_model) = 0 THEN 'device_model' END, CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END,
    CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END) AS grouped_by,
  year_month, division_name, device_model, customer_segment, acquisition_channel,
  CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS total_revenue_bdt, count(*) AS total_orders, sum(quantity) AS devices_sold,
  count(DISTINCT customer_id) AS buyers, CAST(sum(total_amount_bdt) AS DOUBLE) / count(*) AS avg_order_value_bdt
FROM s GROUP BY CUBE (year_month, division_name, device_model, customer_segment, acquisition_channel)
