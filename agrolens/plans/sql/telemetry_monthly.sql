-- uses: clean_customers, clean_readings
WITH g AS (
  SELECT strftime(date, '%Y-%m') AS year_month, division_name,
    sum(CAST(round(soil_moisture_pct * 1000) AS HUGEINT)) AS sm, count(soil_moisture_pct) AS nm,
    sum(CAST(round(soil_ph * 1000) AS HUGEINT)) AS sp, count(soil_ph) AS np,
    sum(CAST(round(battery_pct * 1000) AS HUGEINT)) AS sb, count(battery_pct) AS nb,
    count_if(alert_flag) AS alerts, count(*) AS n, count(DISTINCT device_id) AS active_devices
  FROM readings GROUP BY 1, 2
), q AS (
  SELECT *, (sm * 10) // nullif(1000 * nm, 0) AS qm, (sm * 10) % nullif(1000 * nm, 0) AS rm,
    (sp * 100) // nullif(1000 * np, 0) AS qp, (sp * 100) % nullif(1000 * np, 0) AS rp,
    (sb * 10) // nullif(1000 * nb, 0) AS qb, (sb * 10) % nullif(1000 * nb, 0) AS rb
  FROM g
)
SELECT year_month, division_name,
  CAST(qm + CASE WHEN 2 * rm > 1000 * nm THEN 1 WHEN 2 * rm = 1000 * nm THEN qm % 2 ELSE 0 END AS DOUBLE) / 10 AS avg_soil_moisture_pct,
  CAST(qp + CASE WHEN 2 * rp > 1000 * np THEN 1 WHEN 2 * rp = 1000 * np THEN qp % 2 ELSE 0 END AS DOUBLE) / 100 AS avg_soil_ph,
  CAST(qb + CASE WHEN 2 * rb > 1000 * nb THEN 1 WHEN 2 * rb = 1000 * nb THEN qb % 2 ELSE 0 END AS DOUBLE) / 10 AS avg_battery_pct,
  round_even(CAST(alerts AS DOUBLE) / n * 100, 2) AS alert_rate_pct,
  active_devices
FROM q
