-- uses: clean_customers, clean_sales
SELECT n AS total_customers, rev AS total_revenue_bdt, CAST(rev AS DOUBLE) / nullif(n, 0) AS revenue_per_customer_bdt
FROM (SELECT count(DISTINCT customer_id) AS n FROM clean_customers),
     (SELECT CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS rev FROM clean_sales)
