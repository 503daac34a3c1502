-- What top_reasons_per_city returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH big AS (
  SELECT city FROM subscribers GROUP BY city HAVING count(customer_id) > 30
), r AS (
  SELECT s.city, s.churn_reason, count(s.customer_id) AS n
  FROM subscribers s SEMI JOIN big ON s.city IS NOT DISTINCT FROM big.city
  WHERE s.customer_status = 'Churned' AND s.churn_reason IS NOT NULL
  GROUP BY s.city, s.churn_reason
), k AS (
  SELECT r.*, sum(n) OVER (PARTITION BY city) AS t,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, churn_reason COLLATE "C" ASC) AS reason_rank
  FROM r
)
SELECT city, reason_rank::INTEGER AS reason_rank, churn_reason, n::BIGINT AS churned,
       CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 10 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 10.0 END AS city_share_pct
FROM k WHERE reason_rank <= 3
