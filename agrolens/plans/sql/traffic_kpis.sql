-- uses: clean_traffic
SELECT strftime(date, '%Y-%m') AS year_month, CAST(sum(sessions) AS BIGINT) AS total_sessions, CAST(sum(conversions) AS BIGINT) AS total_conversions,
  CAST(sum(conversions) AS DOUBLE) / nullif(CAST(sum(sessions) AS DOUBLE), 0) * 100 AS conversion_rate_pct,
  avg(bounce_rate_pct) AS avg_bounce_rate_pct
FROM clean_traffic GROUP BY 1
