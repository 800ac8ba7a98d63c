SELECT reading_id, CAST(timezone('UTC', reading_ts) AS DATE) AS date,
  CASE WHEN month(timezone('UTC', reading_ts)) IN (11, 12, 1, 2) THEN 'Rabi (Winter)'
       WHEN month(timezone('UTC', reading_ts)) IN (3, 4, 5, 6) THEN 'Kharif-1 (Pre-Monsoon/Boro)'
       ELSE 'Kharif-2 (Monsoon/Aman)' END AS agri_season
FROM (SELECT DISTINCT reading_id, reading_ts FROM sensor_readings)
