SELECT product_id, device_model, CAST(row_number() OVER (PARTITION BY product_id ORDER BY pos) AS INTEGER) AS position, sensor
FROM (
  SELECT product_id, device_model, pos, trim(item, ) AS sensor
  FROM (SELECT product_id, device_model, unnest(string_split(sensors_included, ',')) AS item,
               generate_subscripts(string_split(sensors_included, ','), 1) AS pos FROM device_models)
)
WHERE length(sensor) > 0
