-- What the top_churn_reasons report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT churn_reason, churn_category, count(customer_id) AS n
  FROM subscribers WHERE customer_status = 'Churned' AND churn_reason IS NOT NULL
  GROUP BY churn_reason, churn_category
), s AS (SELECT g.*, sum(n) OVER () AS t FROM g)
SELECT churn_reason, churn_category, n::BIGINT AS total_churned, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 100 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 100.0 END AS churn_pct
FROM s
ORDER BY total_churned DESC, churn_reason COLLATE "C" ASC, churn_category ASC NULLS FIRST
LIMIT 10
