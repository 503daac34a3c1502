-- What the new_customer_tenure report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
SELECT customer_status, CASE WHEN tenure_in_months <= 1 THEN '1 Month' WHEN tenure_in_months <= 6 THEN '1–6 Months' WHEN tenure_in_months <= 12 THEN '1 Year' WHEN tenure_in_months <= 24 THEN '1–2 Years' ELSE '> 2 Years' END AS tenure_band, count(customer_id)::BIGINT AS customer_count
FROM subscribers WHERE customer_status = 'Joined'
GROUP BY ALL
