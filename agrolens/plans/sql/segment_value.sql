-- uses: clean_customers, clean_sales
SELECT customer_segment, count(DISTINCT customer_id) AS customers, CAST(sum(orders) AS BIGINT) AS orders,
  CAST(round(sum(revenue), 0) AS DOUBLE) AS total_revenue_bdt,
  round(CAST(sum(revenue) AS DOUBLE) / count(DISTINCT customer_id), 0) AS revenue_per_customer_bdt
FROM (
  SELECT c.customer_id, c.customer_segment, count(s.order_id) AS orders, sum(s.total_amount_bdt) AS revenue
  FROM customer_dim c LEFT JOIN clean_sales s ON c.customer_id = s.customer_id
  GROUP BY c.customer_id, c.customer_segment
)
GROUP BY customer_segment
ORDER BY revenue_per_customer_bdt DESC
