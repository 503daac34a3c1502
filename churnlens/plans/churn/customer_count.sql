-- What the customer_count report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
SELECT count(DISTINCT customer_id)::BIGINT AS total_customers FROM subscribers
