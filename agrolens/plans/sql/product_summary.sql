-- uses: clean_sales
SELECT m.device_model, coalesce(s.units_sold, 0) AS units_sold, CAST(coalesce(s.revenue_bdt, 0) AS DECIMAL(28,2)) AS revenue_bdt
FROM (SELECT DISTINCT device_model FROM device_models) m
LEFT JOIN (SELECT device_model, sum(quantity) AS units_sold, sum(total_amount_bdt) AS revenue_bdt FROM clean_sales GROUP BY 1) s
  ON m.device_model = s.device_model
