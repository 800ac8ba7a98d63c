-- uses: clean_sales, clean_customers, clean_readings
WITH reg AS (
  SELECT customer_id, order_id, date AS start,
    CASE WHEN date > DATE '2026-04-30' THEN 0 ELSE greatest(1, CAST(floor((DATE '2026-04-30' - date) / 7) AS BIGINT)) END AS expected_weeks
  FROM clean_sales
  WHERE date IS NOT NULL AND product_id IN (SELECT product_id FROM device_models WHERE category <> 'Entry IoT Sensor')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1
), hits AS (
  SELECT d.customer_id, count(DISTINCT floor((d.date - r.start) / 7)) FILTER (floor((d.date - r.start) / 7) < r.expected_weeks) AS weeks_reported, max(d.date) AS last_reading_date
  FROM (SELECT DISTINCT customer_id, date FROM readings WHERE date IS NOT NULL) d JOIN reg r ON d.customer_id = r.customer_id
  WHERE d.date >= r.start
  GROUP BY d.customer_id
)
SELECT r.customer_id, r.order_id, r.start AS purchase_date, CAST(r.expected_weeks AS BIGINT) AS expected_weeks,
  CAST(coalesce(h.weeks_reported, 0) AS BIGINT) AS weeks_reported,
  CAST(r.expected_weeks - coalesce(h.weeks_reported, 0) AS BIGINT) AS missed_weeks, h.last_reading_date
FROM reg r LEFT JOIN hits h ON r.customer_id = h.customer_id
