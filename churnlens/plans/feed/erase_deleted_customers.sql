-- What erase_deleted_customers returns, stated in DuckDB SQL over views named after the input tables.
WITH known AS (
  SELECT change_id, customer_id, op, changed_at FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op, changed_at, customer_id) = 1
), erased AS (
  SELECT customer_id, max((changed_at, change_id)) AS until FROM known WHERE op = 'delete' GROUP BY customer_id
)
SELECT * FROM subscriber_changes d
WHERE CASE WHEN change_id IN (SELECT change_id FROM known)
           THEN change_id NOT IN (SELECT change_id FROM known JOIN erased USING (customer_id) WHERE (changed_at, change_id) <= until)
           ELSE NOT EXISTS (SELECT 1 FROM erased e WHERE e.customer_id = d.customer_id) END
