-- uses: clean_traffic, clean_calendar
SELECT t.traffic_id, t.date, t.sessions, t.conversions, c.period_flag, c.year_month, c.agri_season
FROM clean_traffic t JOIN calendar c ON t.date = c.date
