-- What feed_quarantine_summary returns, stated in DuckDB SQL over views named after the input tables.
-- Timestamps are returned as UTC wall-clock values.
WITH r AS (
  SELECT source_system, change_id,
         CASE WHEN customer_id IS NULL THEN 'null_customer_id'
              WHEN changed_at IS NULL THEN 'null_changed_at'
              WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op' END AS rule
  FROM subscriber_changes
), g AS (
  SELECT source_system, rule, count(*) AS n, count(DISTINCT change_id) AS c FROM r GROUP BY ALL
), s AS (SELECT g.*, sum(n) OVER (PARTITION BY source_system) AS t FROM g)
SELECT source_system, rule, n::BIGINT AS deliveries, c::BIGINT AS changes, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 1000 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 1000.0 END AS share_pct
FROM s WHERE rule IS NOT NULL
