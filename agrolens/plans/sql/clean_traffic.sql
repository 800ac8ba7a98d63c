t_norm AS (
  SELECT traffic_id, date, division_id, division_name,
    CASE lower(trim(channel, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
      WHEN 'organic search' THEN 'Organic Search'
      WHEN 'social ads' THEN 'Social Ads'
      WHEN 'direct' THEN 'Direct'
      WHEN 'partner/ngo referral' THEN 'Partner/NGO Referral'
      WHEN 'sms campaign' THEN 'SMS Campaign'
      WHEN 'youtube' THEN 'YouTube'
      WHEN 'search ads' THEN 'Search Ads'
      ELSE array_to_string(list_transform(regexp_extract_all(trim(channel, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '\p{L}+|\P{L}'),
                                          lambda x: upper(x[1]) || lower(x[2:])), '')
    END AS channel,
    device_category, sessions, new_users, total_users, bounce_rate_pct, avg_session_duration_sec,
    conversions, conversion_rate_pct
  FROM traffic_export
),
t_dedup AS (SELECT DISTINCT * FROM t_norm),
t_conv AS (
  SELECT *, TRY_CAST(trim(conversions, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) AS conv_num FROM t_dedup
),
t_med AS (
  SELECT division_name, median(bounce_rate_pct) AS med_bounce, median(avg_session_duration_sec) AS med_duration
  FROM t_dedup GROUP BY division_name
),
clean_traffic AS (
  SELECT c.traffic_id, c.date, c.division_id, c.division_name, c.channel, c.device_category,
    c.sessions, c.new_users, c.total_users,
    coalesce(c.bounce_rate_pct, m.med_bounce) AS bounce_rate_pct,
    coalesce(c.avg_session_duration_sec, m.med_duration) AS avg_session_duration_sec,
    CAST(coalesce(CASE WHEN isfinite(c.conv_num) THEN trunc(c.conv_num) END,
                  round_even(CAST(c.conversion_rate_pct AS DECIMAL(18,2)) * c.sessions * 0.01, 0)) AS BIGINT) AS conversions,
    c.conversion_rate_pct,
    (c.conv_num IS NULL OR NOT isfinite(c.conv_num)) AS conv_fixed,
    c.bounce_rate_pct IS NULL AS bounce_missing,
    c.avg_session_duration_sec IS NULL AS duration_missing
  FROM t_conv c LEFT JOIN t_med m ON c.division_name IS NOT DISTINCT FROM m.division_name
)
