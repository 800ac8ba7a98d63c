-- uses: clean_traffic
SELECT strftime(date, '%Y-%m') AS year_month, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(conversions) AS BIGINT) AS conversions,
  round_even(CAST(sum(conversions) AS DOUBLE) / nullif(CAST(sum(sessions) AS DOUBLE), 0) * 100, 2) AS conversion_rate_pct
FROM clean_traffic GROUP BY 1
