-- uses: clean_sales, clean_customers
WITH c AS (SELECT customer_id, date_trunc('month', signup_date) AS signup FROM clean_customers),
s AS (SELECT DISTINCT c.customer_id, c.signup, date_trunc('month', o.date) AS month FROM clean_sales o JOIN c ON o.customer_id = c.customer_id WHERE o.date IS NOT NULL),
cohorts AS (SELECT signup, count(*) AS cohort_size FROM c GROUP BY signup),
spine AS (SELECT signup, cohort_size, unnest(range(1, date_diff('month', signup, (SELECT max(month) FROM s)) + 1)) AS months_after FROM cohorts),
again AS (
  SELECT signup, date_diff('month', signup, month) AS months_after, count(*) AS n
  FROM s WHERE EXISTS (SELECT 1 FROM s e WHERE e.customer_id = s.customer_id AND e.month < s.month) GROUP BY 1, 2
)
SELECT strftime(p.signup, '%Y-%m') AS signup_month, p.months_after, p.cohort_size, coalesce(a.n, 0) AS repeat_buyers, coalesce(a.n, 0) / p.cohort_size * 100 AS repeat_share_pct
FROM spine p LEFT JOIN again a ON a.signup = p.signup AND a.months_after = p.months_after
