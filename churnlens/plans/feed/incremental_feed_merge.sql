-- What incremental_feed_merge returns, stated in DuckDB SQL over views named after the input tables.
WITH w AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC, received_at ASC, op NULLS FIRST, source_system NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), merged AS (
  SELECT customer_id, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason FROM subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = s.customer_id)
  UNION ALL
  SELECT customer_id, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason FROM w WHERE op = 'upsert'
)
SELECT * FROM merged
