-- uses: clean_sales
WITH m AS (SELECT date_trunc('month', date) AS month, sum(total_amount_bdt) AS revenue FROM clean_sales WHERE date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(d AS DATE) AS month FROM range((SELECT min(month) FROM m), (SELECT max(month) FROM m) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
dense AS (SELECT s.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(28,2)) AS revenue_bdt FROM spine s LEFT JOIN m ON s.month = m.month)
SELECT strftime(month, '%Y-%m') AS year_month, revenue_bdt,
  (CAST(revenue_bdt AS DOUBLE) - lag(CAST(revenue_bdt AS DOUBLE)) OVER (ORDER BY month))
    / nullif(lag(CAST(revenue_bdt AS DOUBLE)) OVER (ORDER BY month), 0) * 100 AS mom_growth_pct
FROM dense
