-- uses: clean_sales
SELECT device_model, sum(quantity) AS units_sold, CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS revenue_bdt,
  round(CAST(sum(total_amount_bdt) AS DOUBLE) * 100 / CAST(sum(sum(total_amount_bdt)) OVER () AS DOUBLE), 1) AS pct_of_revenue
FROM clean_sales GROUP BY device_model
ORDER BY revenue_bdt DESC
