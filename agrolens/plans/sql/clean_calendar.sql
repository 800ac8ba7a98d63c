calendar AS (
  SELECT CAST(d AS DATE) AS date,
    strftime(d, '%Y-%m') AS year_month,
    CASE WHEN month(d) IN (11, 12, 1, 2) THEN 'Rabi (Winter)'
         WHEN month(d) IN (3, 4, 5, 6) THEN 'Kharif-1 (Pre-Monsoon/Boro)'
         ELSE 'Kharif-2 (Monsoon/Aman)' END AS agri_season,
    CASE WHEN d < DATE '2025-12-01' THEN 'Pre-UX Overhaul' ELSE 'Post-UX Overhaul' END AS period_flag
  FROM range(DATE '2025-01-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
)
