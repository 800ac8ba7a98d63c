SELECT category, strftime(date, '%Y-%m') AS year_month, count(*) AS opened,
  CAST(count_if(status = 'Resolved') AS BIGINT) AS resolved,
  CAST(count_if(status = 'Pending') AS BIGINT) AS pending,
  CAST(count_if(status = 'Escalated') AS BIGINT) AS escalated,
  CAST(count_if(status = 'Pending') + count_if(status = 'Escalated') AS DOUBLE) / count(*) * 100 AS open_share_pct
FROM help_tickets GROUP BY 1, 2
