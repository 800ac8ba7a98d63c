-- uses: clean_sales
WITH s AS (
  SELECT 'division' AS dimension, division_name AS member, date_trunc('month', date) AS month, total_amount_bdt FROM clean_sales WHERE date IS NOT NULL
  UNION ALL SELECT 'device_model', device_model, date_trunc('month', date), total_amount_bdt FROM clean_sales WHERE date IS NOT NULL
),
months AS (SELECT CAST(d AS DATE) AS month FROM range((SELECT min(month) FROM s), (SELECT max(month) FROM s) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
dense AS (
  SELECT k.dimension, k.member, m.month, CAST(coalesce(sum(s.total_amount_bdt), 0) AS DECIMAL(28,2)) AS revenue_bdt
  FROM (SELECT DISTINCT dimension, member FROM s) k CROSS JOIN months m
  LEFT JOIN s ON s.dimension = k.dimension AND s.member IS NOT DISTINCT FROM k.member AND s.month = m.month
  GROUP BY ALL
)
SELECT dimension, member, strftime(month, '%Y-%m') AS year_month, revenue_bdt,
  (CAST(revenue_bdt AS DOUBLE) - lag(CAST(revenue_bdt AS DOUBLE)) OVER w) / nullif(lag(CAST(revenue_bdt AS DOUBLE)) OVER w, 0) * 100 AS mom_growth_pct,
  CAST(sum(revenue_bdt) OVER (PARTITION BY dimension, member, year(month) ORDER BY month) AS DECIMAL(28,2)) AS ytd_revenue_bdt
FROM dense WINDOW w AS (PARTITION BY dimension, member ORDER BY month)
