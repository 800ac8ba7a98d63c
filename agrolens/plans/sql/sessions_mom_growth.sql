-- uses: clean_traffic
WITH m AS (SELECT date_trunc('month', date) AS month, sum(sessions) AS sessions FROM clean_traffic WHERE date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(d AS DATE) AS month FROM range((SELECT min(month) FROM m), (SELECT max(month) FROM m) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
dense AS (SELECT s.month, CAST(coalesce(m.sessions, 0) AS BIGINT) AS sessions FROM spine s LEFT JOIN m ON s.month = m.month)
SELECT strftime(month, '%Y-%m') AS year_month, sessions,
  CAST(sessions - lag(sessions) OVER (ORDER BY month) AS DOUBLE) / nullif(CAST(lag(sessions) OVER (ORDER BY month) AS DOUBLE), 0) * 100 AS mom_growth_pct
FROM dense
