-- uses: clean_customers, clean_readings
SELECT * FROM readings
