SELECT reading_id,
  CAST(round_even(CAST(CASE WHEN soil_moisture_pct IS NOT NULL THEN greatest(least(soil_moisture_pct, 95), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS soil_moisture_pct,
  CAST(round_even(CAST(CASE WHEN soil_ph IS NOT NULL THEN greatest(least(soil_ph, 8.5), 4.2) END AS DECIMAL(18,3)), 2) AS DOUBLE) AS soil_ph,
  CAST(round_even(CAST(CASE WHEN nitrogen_ppm IS NOT NULL THEN greatest(least(nitrogen_ppm, 100), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS nitrogen_ppm,
  CAST(round_even(CAST(CASE WHEN phosphorus_ppm IS NOT NULL THEN greatest(least(phosphorus_ppm, 80), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS phosphorus_ppm,
  CAST(round_even(CAST(CASE WHEN potassium_ppm IS NOT NULL THEN greatest(least(potassium_ppm, 90), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS potassium_ppm,
  CAST(round_even(CAST(CASE WHEN soil_temp_c IS NOT NULL THEN greatest(least(soil_temp_c, 40), 12) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS soil_temp_c,
  CAST(round_even(CAST(CASE WHEN air_humidity_pct IS NOT NULL THEN greatest(least(air_humidity_pct, 98), 25) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS air_humidity_pct,
  CAST(round_even(CAST(CASE WHEN battery_pct IS NOT NULL THEN greatest(least(battery_pct, 100), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS battery_pct
FROM (SELECT DISTINCT * FROM sensor_readings)
