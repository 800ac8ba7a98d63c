-- uses: clean_customers, clean_readings
SELECT division_name, date, count(*) AS readings, CAST(count_if(alert_flag) AS BIGINT) AS alerts,
  round_even(CAST(count_if(alert_flag) AS DOUBLE) / count(*) * 100, 2) AS alert_rate_pct
FROM readings GROUP BY division_name, date
