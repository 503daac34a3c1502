-- What the top_churn_cities report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT city, count(customer_id) AS n,
         count(CASE WHEN customer_status = 'Churned' THEN customer_id END) AS ch
  FROM subscribers GROUP BY city
)
SELECT city, n::BIGINT AS total_customers, ch::BIGINT AS churned,
       CASE WHEN (n::HUGEINT) IS NULL OR (n::HUGEINT) = 0 THEN NULL ELSE ((100 * (ch::HUGEINT) + (n::HUGEINT) - 1) // (n::HUGEINT))::BIGINT END AS churn_rate_pct
FROM g WHERE n > 30 AND ch > 0
ORDER BY churn_rate_pct DESC, city ASC NULLS FIRST
LIMIT 4
