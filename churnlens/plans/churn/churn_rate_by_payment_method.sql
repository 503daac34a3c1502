-- What the churn_rate_by_payment_method report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT payment_method, count(customer_id) AS n,
         sum(CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END) AS ch,
         (sum(monthly_charge) * 100)::HUGEINT AS cc, count(monthly_charge)::HUGEINT AS nc
  FROM subscribers GROUP BY payment_method
)
SELECT payment_method, n::BIGINT AS total_customers, ch::BIGINT AS churned,
       CASE WHEN (n::HUGEINT) IS NULL OR (n::HUGEINT) = 0 THEN NULL ELSE (sign(ch::HUGEINT) * sign(n::HUGEINT) * ((2 * abs(ch::HUGEINT) * 100 * 10 + abs(n::HUGEINT)) // (2 * abs(n::HUGEINT))))::DOUBLE / 10.0 END AS churn_rate_pct,
       CASE WHEN nc = 0 THEN NULL ELSE (sign(cc) * ((2 * abs(cc) + nc) // (2 * nc)))::DOUBLE / 100.0 END
         AS avg_monthly_charge
FROM g ORDER BY churn_rate_pct DESC NULLS LAST, payment_method ASC NULLS FIRST
