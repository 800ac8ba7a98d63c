SELECT category, avg(resolution_time_hrs) AS avg_resolution_hrs FROM help_tickets GROUP BY category
ORDER BY avg_resolution_hrs ASC NULLS FIRST
