-- uses: clean_sales
SELECT order_id, date, customer_id, division_id, division_name, district_name, product_id, device_model, channel,
  quantity, unit_price_bdt, discount_pct, total_amount_bdt, payment_method
FROM clean_sales
