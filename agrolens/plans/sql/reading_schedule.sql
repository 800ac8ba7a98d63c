-- uses: clean_sales
WITH reg AS (
  SELECT customer_id, order_id, date FROM clean_sales
  WHERE date IS NOT NULL AND product_id IN (SELECT product_id FROM device_models WHERE category <> 'Entry IoT Sensor')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1
), weeks AS (
  SELECT customer_id, order_id, date, unnest(range(0, greatest(1, CAST(floor((DATE '2026-04-30' - date) / 7) AS BIGINT)))) AS week FROM reg
)
SELECT customer_id, order_id, CAST(week AS BIGINT) AS week, CAST(date + CAST(7 * week AS INTEGER) AS DATE) AS reading_date
FROM weeks WHERE date + CAST(7 * week AS INTEGER) <= DATE '2026-04-30'
