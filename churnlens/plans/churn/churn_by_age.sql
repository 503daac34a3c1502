-- What the churn_by_age report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT CASE WHEN age <= 30 THEN '19–30 yrs' WHEN age <= 40 THEN '31–40 yrs' WHEN age <= 50 THEN '41–50 yrs' WHEN age <= 60 THEN '51–60 yrs' ELSE '> 60 yrs' END AS age_group, count(customer_id) AS n
  FROM subscribers WHERE customer_status = 'Churned'
  GROUP BY ALL
), s AS (SELECT g.*, sum(n) OVER () AS t FROM g)
SELECT age_group, n::BIGINT AS churned, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 10 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 10.0 END AS churn_pct
FROM s
ORDER BY churn_pct DESC, age_group ASC NULLS FIRST
