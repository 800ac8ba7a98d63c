-- uses: clean_traffic
WITH t AS (SELECT *, date >= DATE '2025-12-01' AS post FROM clean_traffic WHERE date BETWEEN DATE '2025-01-01' AND DATE '2026-04-30'),
o AS (
  SELECT sum(sessions) FILTER (NOT post) AS s0, sum(sessions) FILTER (post) AS s1,
    sum(conversions) FILTER (NOT post) / s0 * 100 AS r0, sum(conversions) FILTER (post) / s1 * 100 AS r1 FROM t
),
u AS (
  SELECT 'channel' AS dimension, channel AS member, post, sessions, conversions FROM t
  UNION ALL SELECT 'device_category', device_category, post, sessions, conversions FROM t
  UNION ALL SELECT 'division_name', division_name, post, sessions, conversions FROM t
),
m AS (
  SELECT dimension, member, coalesce(sum(sessions) FILTER (NOT post), 0) AS s0, coalesce(sum(sessions) FILTER (post), 0) AS s1,
    sum(conversions) FILTER (NOT post) / nullif(s0, 0) * 100 AS r0, sum(conversions) FILTER (post) / nullif(s1, 0) * 100 AS r1
  FROM u GROUP BY 1, 2
)
SELECT m.dimension, m.member, CAST(m.s0 AS BIGINT) AS sessions_pre, CAST(m.s1 AS BIGINT) AS sessions_post, m.r0 AS rate_pre_pct, m.r1 AS rate_post_pct,
  (coalesce(m.r1, m.r0) - coalesce(m.r0, m.r1)) * (m.s0 / o.s0 + m.s1 / o.s1) / 2 AS rate_effect_pp,
  (m.s1 / o.s1 - m.s0 / o.s0) * ((coalesce(m.r0, m.r1) + coalesce(m.r1, m.r0)) / 2 - (o.r0 + o.r1) / 2) AS mix_effect_pp
FROM m, o
