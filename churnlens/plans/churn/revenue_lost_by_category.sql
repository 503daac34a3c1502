-- What the revenue_lost_by_category report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT churn_category, count(customer_id) AS n, (sum(total_revenue) * 100)::HUGEINT AS c
  FROM subscribers WHERE customer_status = 'Churned' GROUP BY churn_category
), s AS (SELECT g.*, sum(n) OVER () AS t FROM g)
SELECT churn_category,
       (sign(c) * ((abs(c) + 50) // 100))::DOUBLE AS revenue_lost,
       CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE ((100 * (n::HUGEINT) + (t::HUGEINT) - 1) // (t::HUGEINT))::BIGINT END AS churn_pct
FROM s ORDER BY churn_pct DESC, churn_category ASC NULLS FIRST
