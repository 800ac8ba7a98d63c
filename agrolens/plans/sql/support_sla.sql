WITH t AS (
  SELECT *, CASE WHEN date < DATE '2025-12-01' THEN 'Pre-Process Fix' ELSE 'Post-Process Fix' END AS period
  FROM help_tickets
), g AS (
  SELECT category, period, count(*) AS tickets,
    sum(CAST(round(resolution_time_hrs * 1000) AS HUGEINT)) AS sr, count(resolution_time_hrs) AS nr,
    sum(CAST(csat_score AS HUGEINT) * 1000) AS sc, count(csat_score) AS nc
  FROM t GROUP BY category, period
), q AS (
  SELECT *, (sr * 10) // nullif(1000 * nr, 0) AS qr, (sr * 10) % nullif(1000 * nr, 0) AS rr,
    (sc * 100) // nullif(1000 * nc, 0) AS qc, (sc * 100) % nullif(1000 * nc, 0) AS rc
  FROM g
)
SELECT category, period, tickets,
  CAST(qr + CASE WHEN 2 * rr >= 1000 * nr THEN 1 ELSE 0 END AS DOUBLE) / 10 AS avg_resolution_hrs,
  CAST(qc + CASE WHEN 2 * rc >= 1000 * nc THEN 1 ELSE 0 END AS DOUBLE) / 100 AS avg_csat
FROM q
ORDER BY category, period
