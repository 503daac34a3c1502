-- What change_bursts_stream returns, stated in DuckDB SQL over views named after the input tables.
WITH first_delivery AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op, changed_at, source_system, customer_id) = 1
), numbered AS (
  SELECT *, changed_at - lag(changed_at) OVER w < INTERVAL 24 HOUR AS goes_on
  FROM first_delivery WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
), runs AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS run
  FROM numbered
)
SELECT customer_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS changes,
       count(DISTINCT source_system) AS sources
FROM runs GROUP BY customer_id, run HAVING count(*) > 1
