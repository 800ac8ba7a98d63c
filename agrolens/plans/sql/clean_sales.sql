s_parsed AS (
  SELECT *, trim(date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS date_text, coalesce(contains(date, '/'), false) AS has_slash FROM device_orders
),
s_dated AS (
  SELECT * EXCLUDE (date), CAST(CASE
      WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_text, '%Y-%m-%d')
      WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date_text, '%d/%m/%Y')
    END AS DATE) AS date
  FROM s_parsed
),
s_median AS (SELECT CAST(median(CASE WHEN quantity >= 0 THEN quantity END) AS DOUBLE) AS med_quantity FROM device_orders),
clean_sales AS (
  SELECT order_id, date, customer_id, division_id, division_name, district_name, product_id, device_model, channel,
    coalesce(CASE WHEN quantity >= 0 THEN CAST(quantity AS DOUBLE) END, med_quantity) AS quantity,
    unit_price_bdt, discount_pct, total_amount_bdt, payment_method,
    has_slash, coalesce(quantity < 0, false) AS negative_quantity
  FROM s_dated, s_median
)
