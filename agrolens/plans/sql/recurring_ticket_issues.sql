-- uses: clean_sales
WITH reg AS (
  SELECT customer_id, device_model FROM clean_sales
  WHERE date IS NOT NULL AND product_id IN (SELECT product_id FROM device_models WHERE category <> 'Entry IoT Sensor')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1
),
t AS (
  SELECT a.category, a.customer_id, EXISTS (
      SELECT 1 FROM help_tickets b WHERE b.customer_id = a.customer_id AND b.category = a.category
        AND b.date >= a.date - 30 AND (b.date < a.date OR b.date = a.date AND b.ticket_id < a.ticket_id)) AS again
  FROM help_tickets a
)
SELECT t.category, reg.device_model, count(*) AS tickets, count(*) FILTER (again) AS repeat_tickets,
  count(DISTINCT t.customer_id) FILTER (again) AS affected_customers, count(*) FILTER (again) / count(*) * 100 AS repeat_share_pct
FROM t LEFT JOIN reg ON t.customer_id = reg.customer_id GROUP BY ALL
