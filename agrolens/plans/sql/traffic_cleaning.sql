-- uses: clean_traffic
SELECT traffic_id, date, division_id, division_name, channel, device_category, sessions, new_users, total_users, bounce_rate_pct, avg_session_duration_sec, conversions, conversion_rate_pct FROM clean_traffic
