-- uses: clean_traffic, clean_calendar
WITH ch(channel) AS (VALUES ('Organic Search'), ('Social Ads'), ('Direct'), ('Partner/NGO Referral'), ('SMS Campaign'), ('YouTube'), ('Search Ads')),
grid AS (SELECT c.date, d.division_id, ch.channel FROM calendar c, (SELECT DISTINCT division_id FROM division_ref) d, ch),
s AS (SELECT date, division_id, channel, sum(sessions) AS sessions, sum(conversions) AS conversions FROM clean_traffic GROUP BY 1, 2, 3)
SELECT g.date, g.division_id, g.channel, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(s.conversions, 0) AS BIGINT) AS conversions
FROM grid g LEFT JOIN s ON g.date = s.date AND g.division_id = s.division_id AND g.channel = s.channel
