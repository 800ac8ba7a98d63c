-- uses: clean_sales, clean_traffic
WITH m AS (
  SELECT DISTINCT 'month' AS member_type, strftime(date, '%Y-%m') AS member FROM clean_sales WHERE date IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM help_tickets WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'channel', channel FROM clean_traffic WHERE channel IS NOT NULL
)
SELECT member_type, member, row_number() OVER (PARTITION BY member_type ORDER BY member) AS ordinal,
  member_type = 'month' AND member = max(CASE WHEN member_type = 'month' THEN member END) OVER (PARTITION BY member_type) AS is_latest
FROM m
