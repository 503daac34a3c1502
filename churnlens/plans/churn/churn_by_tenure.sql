-- What the churn_by_tenure report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT CASE WHEN tenure_in_months <= 6 THEN '0–6 months' WHEN tenure_in_months <= 12 THEN '7–12 months' WHEN tenure_in_months <= 24 THEN '1–2 years' ELSE '> 2 years' END AS tenure_band, count(customer_id) AS n
  FROM subscribers WHERE customer_status = 'Churned'
  GROUP BY ALL
), s AS (SELECT g.*, sum(n) OVER () AS t FROM g)
SELECT tenure_band, n::BIGINT AS churned, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE ((100 * (n::HUGEINT) + (t::HUGEINT) - 1) // (t::HUGEINT))::BIGINT END AS churn_pct
FROM s
ORDER BY churned DESC, tenure_band ASC NULLS FIRST
