-- What churn_rate_by_contract_and_internet_type returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT contract, internet_type, count(customer_id) AS n,
         count(CASE WHEN customer_status = 'Churned' THEN customer_id END) AS ch
  FROM subscribers GROUP BY ALL
)
SELECT contract, internet_type, n::BIGINT AS total_customers, ch::BIGINT AS churned,
       CASE WHEN (n::HUGEINT) IS NULL OR (n::HUGEINT) = 0 THEN NULL ELSE (sign(ch::HUGEINT) * sign(n::HUGEINT) * ((2 * abs(ch::HUGEINT) * 100 * 10 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 10.0 END AS churn_rate_pct
FROM g
