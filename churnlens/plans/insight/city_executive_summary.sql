-- What city_executive_summary returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH t AS (
  SELECT city, count(*)::HUGEINT AS n, sum(total_revenue) AS rev FROM subscribers GROUP BY city
), c AS (
  SELECT city, count(*)::HUGEINT AS n, sum(total_revenue) AS rev
  FROM subscribers WHERE customer_status = 'Churned' GROUP BY city
), d AS (
  SELECT city, churn_category,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, churn_category ASC NULLS FIRST) AS rk
  FROM subscribers WHERE customer_status = 'Churned' GROUP BY city, churn_category
)
SELECT t.city, t.n::BIGINT AS total_customers, c.n::BIGINT AS total_churned,
       CASE WHEN (t.n) IS NULL OR (t.n) = 0 THEN NULL ELSE (sign(c.n) * sign(t.n) * ((2 * abs(c.n) * 100 * 100 + abs(t.n)) // (2 * abs(t.n))))::DOUBLE / 100.0 END AS churn_rate_pct,
       ceil(t.rev)::BIGINT AS total_revenue_earned, ceil(c.rev)::BIGINT AS total_revenue_lost,
       CASE WHEN ((t.rev * 100)::HUGEINT) IS NULL OR ((t.rev * 100)::HUGEINT) = 0 THEN NULL ELSE (sign((c.rev * 100)::HUGEINT) * sign((t.rev * 100)::HUGEINT) * ((2 * abs((c.rev * 100)::HUGEINT) * 100 * 10 + abs((t.rev * 100)::HUGEINT)) // (2 * abs((t.rev * 100)::HUGEINT))))::DOUBLE / 10.0 END AS revenue_loss_pct,
       d.churn_category AS primary_churn_driver
FROM t JOIN c ON t.city IS NOT DISTINCT FROM c.city
JOIN d ON d.city IS NOT DISTINCT FROM t.city AND d.rk = 1
