-- What city_churn_ranking returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT city, count(customer_id) AS n,
         count(CASE WHEN customer_status = 'Churned' THEN customer_id END) AS ch
  FROM subscribers GROUP BY city
)
SELECT city, n::BIGINT AS total_customers, ch::BIGINT AS churned,
       CASE WHEN (n::HUGEINT) IS NULL OR (n::HUGEINT) = 0 THEN NULL ELSE (sign(ch::HUGEINT) * sign(n::HUGEINT) * ((2 * abs(ch::HUGEINT) * 100 * 100 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 100.0 END AS churn_rate_pct,
       rank() OVER (ORDER BY CASE WHEN n > 0 THEN (ch::HUGEINT * 1000000000000000000) // n END DESC NULLS LAST)::BIGINT
         AS rate_rank
FROM g
