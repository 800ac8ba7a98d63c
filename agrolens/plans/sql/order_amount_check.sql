SELECT order_id, net_amount_bdt, total_amount_bdt, net_amount_bdt = total_amount_bdt AS matches
FROM (
  SELECT order_id, total_amount_bdt,
    CASE WHEN quantity >= 0 THEN CAST(round(CAST(quantity AS DECIMAL(20,0)) * unit_price_bdt * (100 - discount_pct) * 0.01, 2) AS DECIMAL(18,2)) END AS net_amount_bdt
  FROM device_orders
)
