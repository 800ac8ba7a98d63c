-- uses: clean_sales
SELECT district_name, division_name, count(*) AS total_orders, CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS total_revenue_bdt
FROM clean_sales GROUP BY district_name, division_name
ORDER BY total_revenue_bdt DESC, district_name ASC NULLS FIRST, division_name ASC NULLS FIRST
LIMIT 10
