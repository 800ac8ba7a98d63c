-- uses: clean_customers, clean_sales
SELECT c.customer_id, strftime(c.signup_date, '%Y-%m') AS signup_month, count(s.order_id) AS orders,
  CAST(sum(s.total_amount_bdt) AS DECIMAL(28,2)) AS revenue_bdt,
  CAST(coalesce(sum(CASE WHEN strftime(s.date, '%Y-%m') = strftime(c.signup_date, '%Y-%m') THEN s.total_amount_bdt END), 0) AS DECIMAL(28,2)) AS same_month_revenue_bdt
FROM clean_customers c LEFT JOIN clean_sales s ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.signup_date
