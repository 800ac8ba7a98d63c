-- uses: clean_sales
SELECT order_id, seq, 'ORD' || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0') AS order_key
FROM (SELECT order_id, row_number() OVER (ORDER BY date ASC NULLS LAST, order_id ASC) AS seq FROM clean_sales)
