-- uses: clean_sales
SELECT s.division_name, CAST(sum(s.total_amount_bdt) AS DECIMAL(28,2)) AS revenue_bdt, min(d.latitude) AS latitude, min(d.longitude) AS longitude
FROM clean_sales s LEFT JOIN (SELECT division_name, min(latitude) AS latitude, min(longitude) AS longitude FROM division_ref GROUP BY 1) d
  ON s.division_name = d.division_name
GROUP BY s.division_name
ORDER BY revenue_bdt DESC
