-- uses: clean_sales
WITH m AS (
  SELECT strftime(date, '%Y-%m') AS year_month, sum(total_amount_bdt) AS revenue_bdt, count(*) AS orders
  FROM clean_sales WHERE date IS NOT NULL GROUP BY 1
)
SELECT year_month, CAST(revenue_bdt AS DECIMAL(28,2)) AS revenue_bdt, orders,
  round((CAST(revenue_bdt AS DOUBLE) - lag(CAST(revenue_bdt AS DOUBLE)) OVER (ORDER BY year_month)) * 100
        / nullif(lag(CAST(revenue_bdt AS DOUBLE)) OVER (ORDER BY year_month), 0), 1) AS mom_growth_pct
FROM m
