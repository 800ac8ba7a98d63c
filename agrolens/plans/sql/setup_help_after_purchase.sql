-- uses: clean_sales
WITH o AS (
  SELECT s.order_id, s.division_name, s.date, min(t.date) AS ticket_date
  FROM clean_sales s LEFT JOIN help_tickets t
    ON t.customer_id = s.customer_id AND t.category = 'Device Setup' AND t.date BETWEEN s.date AND s.date + 30
  WHERE s.date <= DATE '2026-03-31' GROUP BY ALL
)
SELECT division_name, CASE WHEN date < DATE '2025-12-01' THEN 'Pre-Process Fix' ELSE 'Post-Process Fix' END AS period, count(*) AS orders,
  count(ticket_date) AS orders_with_setup_ticket, count(ticket_date) / count(*) * 100 AS setup_ticket_share_pct, avg(ticket_date - date) AS avg_days_to_ticket
FROM o GROUP BY 1, 2
