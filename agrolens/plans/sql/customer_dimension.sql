-- uses: clean_customers
SELECT customer_id, division_name, district_name, farm_size_acres, customer_segment, crop_type, signup_date,
  acquisition_channel, district_id, division_id
FROM customer_dim
