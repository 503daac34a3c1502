-- What the status_distribution report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH g AS (SELECT customer_status, count(*) AS n FROM subscribers GROUP BY customer_status),
s AS (SELECT g.*, sum(n) OVER () AS t FROM g)
SELECT customer_status, n::BIGINT AS customer_count, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 100 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 100.0 END AS percentage FROM s
