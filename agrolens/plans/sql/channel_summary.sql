-- uses: clean_traffic
SELECT channel, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(conversions) AS BIGINT) AS conversions,
  coalesce(CAST(sum(conversions) AS DOUBLE) / nullif(CAST(sum(sessions) AS DOUBLE), 0) * 100, 0) AS conversion_rate_pct
FROM clean_traffic GROUP BY channel
