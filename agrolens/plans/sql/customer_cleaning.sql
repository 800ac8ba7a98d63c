-- uses: clean_customers
SELECT customer_id, division_name, district_name, farm_size_acres, crop_type, signup_date, acquisition_channel
FROM clean_customers
