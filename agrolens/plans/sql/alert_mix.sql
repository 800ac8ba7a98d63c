-- uses: clean_customers, clean_readings
SELECT alert_type, count(*) AS readings, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS share_pct
FROM readings WHERE alert_flag GROUP BY alert_type ORDER BY readings DESC
