r_unique AS (SELECT DISTINCT * FROM sensor_readings),
r_caps AS (
  SELECT product_id, min(device_model) AS device_model,
    bool_and(coalesce(list_contains(list_transform(string_split(sensors_included, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), 'NPK'), false)) AS npk
  FROM device_models GROUP BY product_id
),
r_alerts AS (
  SELECT r.*, k.device_model, coalesce(k.npk, false) AS npk,
    CASE WHEN r.battery_pct < 15 THEN 'Low Battery'
         WHEN r.soil_ph < 5.2 OR r.soil_ph > 7.8 THEN 'Soil pH Out of Range'
         WHEN r.soil_moisture_pct < 15 OR r.soil_moisture_pct > 85 THEN 'Moisture Stress'
         ELSE 'None' END AS alert_type
  FROM r_unique r LEFT JOIN r_caps k ON r.product_id = k.product_id
),
r_clipped AS (
  SELECT reading_id, device_id, customer_id, product_id, device_model, reading_ts, alert_type,
    CAST(round_even(CAST(CASE WHEN soil_moisture_pct IS NOT NULL THEN greatest(least(soil_moisture_pct, 95), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS soil_moisture_pct,
    CAST(round_even(CAST(CASE WHEN soil_ph IS NOT NULL THEN greatest(least(soil_ph, 8.5), 4.2) END AS DECIMAL(18,3)), 2) AS DOUBLE) AS soil_ph,
    CAST(round_even(CAST(CASE WHEN CASE WHEN npk THEN nitrogen_ppm END IS NOT NULL THEN greatest(least(CASE WHEN npk THEN nitrogen_ppm END, 100), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS nitrogen_ppm,
    CAST(round_even(CAST(CASE WHEN CASE WHEN npk THEN phosphorus_ppm END IS NOT NULL THEN greatest(least(CASE WHEN npk THEN phosphorus_ppm END, 80), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS phosphorus_ppm,
    CAST(round_even(CAST(CASE WHEN CASE WHEN npk THEN potassium_ppm END IS NOT NULL THEN greatest(least(CASE WHEN npk THEN potassium_ppm END, 90), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS potassium_ppm,
    CAST(round_even(CAST(CASE WHEN soil_temp_c IS NOT NULL THEN greatest(least(soil_temp_c, 40), 12) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS soil_temp_c,
    CAST(round_even(CAST(CASE WHEN air_humidity_pct IS NOT NULL THEN greatest(least(air_humidity_pct, 98), 25) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS air_humidity_pct,
    CAST(round_even(CAST(CASE WHEN battery_pct IS NOT NULL THEN greatest(least(battery_pct, 100), 5) END AS DECIMAL(18,3)), 1) AS DOUBLE) AS battery_pct
  FROM r_alerts
),
readings AS (
  SELECT r.reading_id, r.device_id, r.customer_id, CAST(timezone('UTC', r.reading_ts) AS DATE) AS date,
    dv.division_id, c.division_name, c.district_name, r.device_model,
    r.soil_moisture_pct, r.soil_ph, r.nitrogen_ppm, r.phosphorus_ppm, r.potassium_ppm,
    r.soil_temp_c, r.air_humidity_pct, r.battery_pct, r.alert_type <> 'None' AS alert_flag, r.alert_type
  FROM r_clipped r
  LEFT JOIN clean_customers c ON r.customer_id = c.customer_id
  LEFT JOIN (SELECT division_name, min(division_id) AS division_id FROM division_ref GROUP BY 1) dv
    ON c.division_name = dv.division_name
)
