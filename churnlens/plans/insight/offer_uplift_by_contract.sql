-- What offer_uplift_by_contract returns, stated in DuckDB SQL over the view subscribers.
WITH g AS (
  SELECT contract, offer, count(customer_id)::HUGEINT AS n,
         sum(CASE WHEN customer_status = 'Stayed' THEN 1 ELSE 0 END)::HUGEINT AS st
  FROM subscribers GROUP BY ALL
), b AS (
  SELECT g.*, max(CASE WHEN offer = 'None' THEN n END) OVER (PARTITION BY contract) AS n0,
         max(CASE WHEN offer = 'None' THEN st END) OVER (PARTITION BY contract) AS s0
  FROM g
), r AS (
  SELECT *, st * 1000 AS a1, n AS d1, s0 * 1000 AS a2, n0 AS d2, (st * n0 - s0 * n) * 1000 AS a3, n * n0 AS d3 FROM b
)
SELECT contract, offer, n::BIGINT AS total_customers, st::BIGINT AS stayed,
       CASE WHEN d1 IS NULL OR d1 = 0 THEN NULL ELSE (sign(a1) * sign(d1) * ((2 * abs(a1) + abs(d1)) // (2 * abs(d1))))::DOUBLE / 10.0 END AS retention_rate_pct,
       CASE WHEN d2 IS NULL OR d2 = 0 THEN NULL ELSE (sign(a2) * sign(d2) * ((2 * abs(a2) + abs(d2)) // (2 * abs(d2))))::DOUBLE / 10.0 END AS baseline_rate_pct,
       CASE WHEN d3 IS NULL OR d3 = 0 THEN NULL ELSE (sign(a3) * sign(d3) * ((2 * abs(a3) + abs(d3)) // (2 * abs(d3))))::DOUBLE / 10.0 END AS uplift_pts
FROM r
