-- uses: clean_customers, clean_sales
SELECT signup_month, count(DISTINCT customer_id) AS new_customers,
  CAST(coalesce(round(sum(same_month), 0), 0) AS DOUBLE) AS revenue_from_orders_same_month
FROM (
  SELECT c.customer_id, strftime(c.signup_date, '%Y-%m') AS signup_month,
    sum(CASE WHEN strftime(s.date, '%Y-%m') = strftime(c.signup_date, '%Y-%m') THEN s.total_amount_bdt END) AS same_month
  FROM clean_customers c LEFT JOIN clean_sales s ON c.customer_id = s.customer_id
  GROUP BY c.customer_id, c.signup_date
)
GROUP BY signup_month
