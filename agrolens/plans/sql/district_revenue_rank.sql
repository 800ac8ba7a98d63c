-- uses: clean_sales
SELECT district_name, division_name, CAST(sum(total_amount_bdt) AS DECIMAL(28,2)) AS revenue_bdt,
  rank() OVER (ORDER BY sum(total_amount_bdt) DESC) AS revenue_rank
FROM clean_sales GROUP BY district_name, division_name
