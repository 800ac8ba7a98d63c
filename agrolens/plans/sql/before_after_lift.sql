-- uses: clean_traffic, clean_calendar
WITH p AS (
  SELECT c.period_flag, sum(CAST(round(t.conversion_rate_pct * 100) AS HUGEINT)) AS s_rate, count(t.conversion_rate_pct) AS n_rate,
    CAST(sum(t.sessions) AS HUGEINT) AS s_sessions, count(DISTINCT t.date) AS days
  FROM clean_traffic t JOIN calendar c ON t.date = c.date GROUP BY c.period_flag
), q AS (
  SELECT period_flag, s_rate // n_rate AS qa, s_rate % n_rate AS ra, n_rate,
    (s_sessions * 100) // days AS qd, (s_sessions * 100) % days AS rd, days
  FROM p
), v AS (
  SELECT period_flag,
    CAST(qa + CASE WHEN 2 * ra > n_rate THEN 1 WHEN 2 * ra = n_rate THEN qa % 2 ELSE 0 END AS DOUBLE) / 100 AS rate,
    CAST(qd + CASE WHEN 2 * rd > days THEN 1 WHEN 2 * rd = days THEN qd % 2 ELSE 0 END AS DOUBLE) / 100 AS daily
  FROM q
), r AS (
  SELECT max(CASE WHEN period_flag = 'Pre-UX Overhaul' THEN rate END) AS pre_rate,
         max(CASE WHEN period_flag = 'Post-UX Overhaul' THEN rate END) AS post_rate,
         max(CASE WHEN period_flag = 'Pre-UX Overhaul' THEN daily END) AS pre_daily,
         max(CASE WHEN period_flag = 'Post-UX Overhaul' THEN daily END) AS post_daily
  FROM v
)
SELECT pre_rate AS pre_avg_conversion_rate_pct, post_rate AS post_avg_conversion_rate_pct,
  round_even((post_rate / nullif(pre_rate, 0) - 1) * 100, 1) AS conversion_rate_lift_pct,
  pre_daily AS pre_avg_daily_sessions, post_daily AS post_avg_daily_sessions,
  round_even((post_daily / nullif(pre_daily, 0) - 1) * 100, 1) AS visitor_traffic_lift_pct
FROM r
