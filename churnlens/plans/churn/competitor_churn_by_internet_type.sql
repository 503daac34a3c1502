-- What the competitor_churn_by_internet_type report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT internet_type AS internet_type, churn_category, count(customer_id) AS n
  FROM subscribers WHERE customer_status = 'Churned' AND churn_category = 'Competitor'
  GROUP BY ALL
), s AS (SELECT g.*, sum(n) OVER () AS t FROM g)
SELECT internet_type, churn_category, n::BIGINT AS churned, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 10 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 10.0 END AS churn_pct
FROM s
ORDER BY churn_pct DESC, internet_type ASC NULLS FIRST
