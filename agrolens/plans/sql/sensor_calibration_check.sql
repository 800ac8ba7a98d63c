-- uses: clean_customers, clean_readings
WITH w AS (
  SELECT device_id, district_name, date_trunc('week', date) AS week, avg(soil_ph) AS ph
  FROM readings WHERE soil_ph IS NOT NULL AND district_name IS NOT NULL GROUP BY 1, 2, 3
),
c AS (
  SELECT a.device_id, a.ph, median(b.ph) AS neighbour
  FROM w a JOIN w b ON a.district_name = b.district_name AND a.week = b.week AND a.device_id <> b.device_id GROUP BY a.device_id, a.district_name, a.week, a.ph
)
SELECT device_id, count(*) AS weeks_compared, avg(ph) AS mean_ph, avg(neighbour) AS neighbour_ph FROM c GROUP BY 1
