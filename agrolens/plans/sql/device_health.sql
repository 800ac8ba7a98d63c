-- uses: clean_customers, clean_readings
WITH g AS (
  SELECT division_name, count(*) AS total_readings, CAST(count_if(alert_flag) AS BIGINT) AS alert_readings,
    sum(CAST(round(soil_moisture_pct * 1000) AS HUGEINT)) AS sm, count(soil_moisture_pct) AS nm,
    sum(CAST(round(soil_ph * 1000) AS HUGEINT)) AS sp, count(soil_ph) AS np
  FROM readings GROUP BY division_name
), q AS (
  SELECT *, (sm * 10) // nullif(1000 * nm, 0) AS qm, (sm * 10) % nullif(1000 * nm, 0) AS rm,
    (sp * 100) // nullif(1000 * np, 0) AS qp, (sp * 100) % nullif(1000 * np, 0) AS rp
  FROM g
)
SELECT division_name, total_readings, alert_readings,
  round(CAST(alert_readings AS DOUBLE) * 100 / total_readings, 2) AS alert_rate_pct,
  CAST(qm + CASE WHEN 2 * rm >= 1000 * nm THEN 1 ELSE 0 END AS DOUBLE) / 10 AS avg_soil_moisture_pct,
  CAST(qp + CASE WHEN 2 * rp >= 1000 * np THEN 1 ELSE 0 END AS DOUBLE) / 100 AS avg_soil_ph
FROM q
ORDER BY alert_rate_pct DESC
