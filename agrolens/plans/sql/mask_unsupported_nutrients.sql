SELECT r.reading_id, r.product_id,
  CASE WHEN k.npk THEN r.nitrogen_ppm END AS nitrogen_ppm,
  CASE WHEN k.npk THEN r.phosphorus_ppm END AS phosphorus_ppm,
  CASE WHEN k.npk THEN r.potassium_ppm END AS potassium_ppm
FROM (SELECT DISTINCT * FROM sensor_readings) r
LEFT JOIN (
  SELECT product_id, bool_and(coalesce(list_contains(list_transform(string_split(sensors_included, ','), lambda x: trim(x, )), 'NPK'), false)) AS npk
  FROM device_models GROUP BY product_id
) k ON r.product_id = k.product_id
