-- uses: clean_traffic, clean_calendar
SELECT c.period_flag, count(DISTINCT t.date) AS days_in_period, CAST(sum(t.sessions) AS BIGINT) AS total_sessions,
  round(CAST(sum(t.sessions) AS DOUBLE) / count(DISTINCT t.date), 1) AS avg_daily_sessions,
  CAST(sum(t.conversions) AS BIGINT) AS total_conversions,
  round(CAST(sum(t.conversions) AS DOUBLE) * 100 / nullif(CAST(sum(t.sessions) AS DOUBLE), 0), 2) AS conversion_rate_pct
FROM clean_traffic t JOIN calendar c ON t.date = c.date
GROUP BY c.period_flag
