-- What the duplicate_customers report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
SELECT customer_id, count(customer_id)::BIGINT AS duplicate_count
FROM subscribers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(customer_id) > 1
