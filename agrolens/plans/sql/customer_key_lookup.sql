-- uses: clean_customers
SELECT customer_id, district_name, division_name, district_id, division_id FROM customer_dim
