-- What change_arrival_lag returns, stated in DuckDB SQL over views named after the input tables.
-- Timestamps are returned as UTC wall-clock values.
WITH l AS (
  SELECT source_system,
         row_number() OVER (PARTITION BY change_id ORDER BY received_at, source_system) AS delivery, epoch_us(received_at) - epoch_us(changed_at) AS lag_us
  FROM subscriber_changes WHERE changed_at IS NOT NULL
)
SELECT source_system, count(*)::BIGINT AS deliveries,
       count(CASE WHEN lag_us > 86400000000 THEN 1 END)::BIGINT AS late_deliveries,
       count(CASE WHEN delivery > 1 THEN 1 END)::BIGINT AS redeliveries,
       max(lag_us)::DOUBLE / 1000000.0 AS max_lag_seconds,
       sum(lag_us)::HUGEINT::DOUBLE / count(*)::DOUBLE / 1000000.0 AS mean_lag_seconds
FROM l GROUP BY source_system
