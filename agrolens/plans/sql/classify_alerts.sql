SELECT reading_id, alert_type <> 'None' AS alert_flag, alert_type
FROM (
  SELECT reading_id,
    CASE WHEN battery_pct < 15 THEN 'Low Battery'
         WHEN soil_ph < 5.2 OR soil_ph > 7.8 THEN 'Soil pH Out of Range'
         WHEN soil_moisture_pct < 15 OR soil_moisture_pct > 85 THEN 'Moisture Stress'
         ELSE 'None' END AS alert_type
  FROM (SELECT DISTINCT * FROM sensor_readings)
)
