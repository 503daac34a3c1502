-- What the revenue_by_status report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (
  SELECT customer_status, count(customer_id) AS n, sum(total_revenue) AS rev
  FROM subscribers GROUP BY customer_status
), s AS (SELECT g.*, (rev * 100)::HUGEINT AS c, (sum(rev) OVER () * 100)::HUGEINT AS tc FROM g)
SELECT customer_status, n::BIGINT AS customer_count, ceil(rev)::BIGINT AS total_revenue,
       CASE WHEN (tc) IS NULL OR (tc) = 0 THEN NULL ELSE (sign(c) * sign(tc) * ((2 * abs(c) * 100 * 10 + abs(tc)) // (2 * abs(tc))))::DOUBLE / 10.0 END AS revenue_percentage
FROM s
