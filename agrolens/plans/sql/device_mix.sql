-- uses: clean_sales
SELECT device_model, sum(quantity) AS units, sum(quantity) / sum(sum(quantity)) OVER () * 100 AS share_of_units_pct
FROM clean_sales GROUP BY device_model ORDER BY units DESC
