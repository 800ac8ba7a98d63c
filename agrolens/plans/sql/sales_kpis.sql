-- uses: clean_sales
SELECT strftime(date, '%Y-%m') AS year_month, CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS total_revenue_bdt,
  count(*) AS total_orders, sum(quantity) AS devices_sold,
  CAST(sum(total_amount_bdt) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value_bdt
FROM clean_sales GROUP BY 1
