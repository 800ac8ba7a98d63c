-- uses: clean_customers, clean_readings
WITH d AS (SELECT division_name, count(*) AS n, count(*) FILTER (alert_flag) AS alerts FROM readings GROUP BY 1)
SELECT r.division_name, r.alert_type, count(*) AS alert_readings, count(*) / any_value(d.alerts) * 100 AS share_of_alerts_pct, count(*) / any_value(d.n) * 100 AS alert_rate_pct
FROM readings r JOIN d ON r.division_name IS NOT DISTINCT FROM d.division_name WHERE r.alert_flag GROUP BY 1, 2
