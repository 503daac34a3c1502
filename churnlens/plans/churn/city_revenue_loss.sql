-- What the city_revenue_loss report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT city, count(customer_id) AS n, sum(total_revenue) AS tot,
         sum(CASE WHEN customer_status = 'Churned' THEN total_revenue ELSE 0 END) AS lost
  FROM subscribers GROUP BY city HAVING count(customer_id) > 30
)
SELECT city, n::BIGINT AS total_customers, ceil(tot)::BIGINT AS total_revenue,
       ceil(lost)::BIGINT AS revenue_lost,
       CASE WHEN ((tot * 100)::HUGEINT) IS NULL OR ((tot * 100)::HUGEINT) = 0 THEN NULL ELSE (sign((lost * 100)::HUGEINT) * sign((tot * 100)::HUGEINT) * ((2 * abs((lost * 100)::HUGEINT) * 100 * 10 + abs((tot * 100)::HUGEINT)) // (2 * abs((tot * 100)::HUGEINT))))::DOUBLE / 10.0 END AS revenue_loss_pct
FROM g ORDER BY revenue_lost DESC NULLS LAST, city ASC NULLS FIRST
LIMIT 10
