-- What attribute_change_log returns, stated in DuckDB SQL over views named after the input tables.
WITH usable AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op, changed_at, source_system, customer_id, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), states AS (
  SELECT customer_id, NULL::BIGINT AS change_id, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS changed_at, NULL AS source_system, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason
  FROM (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
  UNION ALL
  SELECT customer_id, change_id, changed_at, source_system, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason FROM usable WHERE op = 'upsert'
), long AS (
  SELECT customer_id, change_id, changed_at, source_system, unnest(['customer_status', 'gender', 'age', 'married', 'number_of_dependents', 'city', 'number_of_referrals', 'tenure_in_months', 'offer', 'phone_service', 'internet_service', 'internet_type', 'premium_tech_support', 'contract', 'payment_method', 'monthly_charge', 'total_revenue', 'churn_category', 'churn_reason']) AS attribute,
    unnest([customer_status::VARCHAR, gender::VARCHAR, age::VARCHAR, married::VARCHAR, number_of_dependents::VARCHAR, city::VARCHAR, number_of_referrals::VARCHAR, tenure_in_months::VARCHAR, offer::VARCHAR, phone_service::VARCHAR, internet_service::VARCHAR, internet_type::VARCHAR, premium_tech_support::VARCHAR, contract::VARCHAR, payment_method::VARCHAR, monthly_charge::VARCHAR, total_revenue::VARCHAR, churn_category::VARCHAR, churn_reason::VARCHAR]) AS new_value
  FROM states
), compared AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS nth FROM long
  WINDOW w AS (PARTITION BY customer_id, attribute ORDER BY changed_at, change_id NULLS FIRST)
)
SELECT change_id, attribute, customer_id, changed_at, source_system, old_value, new_value FROM compared
WHERE nth > 1 AND old_value IS DISTINCT FROM new_value
