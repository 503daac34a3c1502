-- What conflicting_customer_records returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH v AS (
  SELECT customer_id, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason, count(*) AS copies FROM subscribers WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM v GROUP BY customer_id HAVING count(*) >= 2
