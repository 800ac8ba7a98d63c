SELECT category, total_tickets, avg_resolution_hrs, avg_csat,
  CAST(resolved AS DOUBLE) / nullif(total_tickets, 0) * 100 AS pct_resolved,
  resolution_hrs_pre, resolution_hrs_post,
  (resolution_hrs_pre - resolution_hrs_post) / nullif(resolution_hrs_pre, 0) * 100 AS resolution_improvement_pct
FROM (
  SELECT category, count(*) AS total_tickets, avg(resolution_time_hrs) AS avg_resolution_hrs, avg(csat_score) AS avg_csat,
    count_if(status = 'Resolved') AS resolved,
    avg(CASE WHEN date < DATE '2025-12-01' THEN resolution_time_hrs END) AS resolution_hrs_pre,
    avg(CASE WHEN date >= DATE '2025-12-01' THEN resolution_time_hrs END) AS resolution_hrs_post
  FROM help_tickets GROUP BY category
)
