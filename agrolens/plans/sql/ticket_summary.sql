SELECT category, count(*) AS tickets, coalesce(avg(resolution_time_hrs), 0) AS avg_resolution_hrs, coalesce(avg(csat_score), 0) AS avg_csat
FROM help_tickets GROUP BY category
