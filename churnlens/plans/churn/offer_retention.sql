-- What the offer_retention report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT offer, count(customer_id) AS n,
         sum(CASE WHEN customer_status = 'Stayed' THEN 1 ELSE 0 END) AS st,
         sum(CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END) AS ch
  FROM subscribers GROUP BY offer
)
SELECT offer, n::BIGINT AS total_customers, st::BIGINT AS stayed, ch::BIGINT AS churned,
       CASE WHEN (n::HUGEINT) IS NULL OR (n::HUGEINT) = 0 THEN NULL ELSE (sign(st::HUGEINT) * sign(n::HUGEINT) * ((2 * abs(st::HUGEINT) * 100 * 10 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 10.0 END AS retention_rate_pct
FROM g ORDER BY retention_rate_pct DESC NULLS LAST, offer ASC NULLS FIRST
