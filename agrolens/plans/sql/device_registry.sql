-- uses: clean_sales
SELECT customer_id, order_id, date, product_id, device_model
FROM clean_sales
WHERE date IS NOT NULL AND product_id IN (SELECT product_id FROM device_models WHERE category <> 'Entry IoT Sensor')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1
