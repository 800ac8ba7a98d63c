SELECT ticket_id, date,
  CASE WHEN date < DATE '2025-12-01' THEN 'Pre-Process Fix' WHEN date >= DATE '2025-12-01' THEN 'Post-Process Fix' END AS period
FROM help_tickets
