-- uses: clean_traffic
WITH g AS (
  SELECT
    sum(CASE WHEN date < DATE '2025-12-01' THEN sessions END) AS sessions_pre,
    sum(CASE WHEN date >= DATE '2025-12-01' THEN sessions END) AS sessions_post,
    sum(CASE WHEN date < DATE '2025-12-01' THEN conversions END) AS cpre,
    sum(CASE WHEN date >= DATE '2025-12-01' THEN conversions END) AS cpost,
    count(DISTINCT CASE WHEN date < DATE '2025-12-01' THEN date END) AS dpre,
    count(DISTINCT CASE WHEN date >= DATE '2025-12-01' THEN date END) AS dpost
  FROM clean_traffic WHERE date >= DATE '2025-01-01' AND date <= DATE '2026-04-30'
), r AS (
  SELECT *, CAST(cpre AS DOUBLE) / nullif(CAST(sessions_pre AS DOUBLE), 0) * 100 AS conversion_rate_pre_pct,
    CAST(cpost AS DOUBLE) / nullif(CAST(sessions_post AS DOUBLE), 0) * 100 AS conversion_rate_post_pct,
    CAST(sessions_pre AS DOUBLE) / nullif(dpre, 0) AS pd_pre, CAST(sessions_post AS DOUBLE) / nullif(dpost, 0) AS pd_post
  FROM g
)
SELECT CAST(sessions_pre AS BIGINT) AS sessions_pre, CAST(sessions_post AS BIGINT) AS sessions_post,
  conversion_rate_pre_pct, conversion_rate_post_pct,
  (conversion_rate_post_pct - conversion_rate_pre_pct) / nullif(conversion_rate_pre_pct, 0) * 100 AS conversion_lift_pct,
  CAST(sessions_post - sessions_pre AS DOUBLE) / nullif(CAST(sessions_pre AS DOUBLE), 0) * 100 AS traffic_lift_total_pct,
  (pd_post - pd_pre) / nullif(pd_pre, 0) * 100 AS traffic_lift_per_day_pct
FROM r
