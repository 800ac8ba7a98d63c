-- uses: clean_traffic, clean_calendar
SELECT t.date, c.period_flag, avg(t.conversion_rate_pct) AS avg_conversion_rate_pct
FROM clean_traffic t JOIN calendar c ON t.date = c.date GROUP BY t.date, c.period_flag
