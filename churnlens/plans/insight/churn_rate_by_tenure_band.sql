-- What churn_rate_by_tenure_band returns, stated in DuckDB SQL over the view subscribers.
WITH g AS (
  SELECT CASE WHEN tenure_in_months <= 6 THEN '0–6 months' WHEN tenure_in_months <= 12 THEN '7–12 months' WHEN tenure_in_months <= 24 THEN '1–2 years' ELSE '> 2 years' END AS tenure_band, count(customer_id) AS n,
         count(CASE WHEN customer_status = 'Churned' THEN customer_id END) AS ch
  FROM subscribers GROUP BY ALL
)
SELECT tenure_band, n::BIGINT AS total_customers, ch::BIGINT AS churned, CASE WHEN (n::HUGEINT) IS NULL OR (n::HUGEINT) = 0 THEN NULL ELSE (sign(ch::HUGEINT) * sign(n::HUGEINT) * ((2 * abs(ch::HUGEINT) * 100 * 10 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 10.0 END AS churn_rate_pct
FROM g
