-- uses: clean_customers, clean_readings
SELECT division_name, count(DISTINCT device_id) AS active_devices,
  CAST(count_if(alert_flag) AS DOUBLE) / nullif(count(*), 0) * 100 AS alert_rate_pct,
  avg(soil_moisture_pct) AS avg_soil_moisture_pct, avg(soil_ph) AS avg_soil_ph
FROM readings GROUP BY division_name
