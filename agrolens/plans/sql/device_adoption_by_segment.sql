-- uses: clean_sales, clean_customers
SELECT c.customer_segment, m.product_id, m.device_model, count(DISTINCT c.customer_id) AS customers,
  count(DISTINCT s.customer_id) AS adopters, coalesce(sum(s.quantity), 0) AS units, count(DISTINCT s.customer_id) / count(DISTINCT c.customer_id) * 100 AS adoption_pct
FROM customer_dim c CROSS JOIN device_models m LEFT JOIN clean_sales s ON s.customer_id = c.customer_id AND s.product_id = m.product_id
GROUP BY 1, 2, 3
