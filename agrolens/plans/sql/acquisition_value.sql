-- uses: clean_customers, clean_sales
SELECT acquisition_channel, count(DISTINCT customer_id) AS customers,
  CAST(round(sum(revenue), 0) AS DOUBLE) AS total_revenue_bdt,
  round(CAST(sum(revenue) AS DOUBLE) / count(DISTINCT customer_id), 0) AS revenue_per_customer_bdt
FROM (
  SELECT c.customer_id, c.acquisition_channel, sum(s.total_amount_bdt) AS revenue
  FROM clean_customers c LEFT JOIN clean_sales s ON c.customer_id = s.customer_id
  GROUP BY c.customer_id, c.acquisition_channel
)
GROUP BY acquisition_channel
ORDER BY revenue_per_customer_bdt DESC
