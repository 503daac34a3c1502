-- What conflicting_source_updates returns, stated in DuckDB SQL over views named after the input tables.
WITH d AS (
  SELECT * FROM subscriber_changes
  WHERE op = 'upsert' AND customer_id IS NOT NULL AND changed_at IS NOT NULL AND customer_status IS NOT NULL
), pairs AS (
  SELECT a.customer_id, a.source_system AS source_a, b.source_system AS source_b,
    unnest([a.change_id, b.change_id]) AS change_id, unnest([a.changed_at, b.changed_at]) AS changed_at
  FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.source_system < b.source_system
    AND a.customer_status <> b.customer_status AND a.change_id <> b.change_id
    AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 3600000000
)
SELECT customer_id, source_a, source_b, count(DISTINCT change_id) AS changes, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM pairs GROUP BY ALL
