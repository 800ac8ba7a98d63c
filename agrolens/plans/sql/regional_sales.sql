-- uses: clean_sales
SELECT division_name, count(*) AS total_orders, sum(quantity) AS units_sold,
  CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS total_revenue_bdt,
  round(avg(total_amount_bdt), 0) AS avg_order_value_bdt,
  round(CAST(sum(total_amount_bdt) AS DOUBLE) * 100 / CAST(sum(sum(total_amount_bdt)) OVER () AS DOUBLE), 1) AS pct_of_total_revenue
FROM clean_sales GROUP BY division_name
ORDER BY total_revenue_bdt DESC
