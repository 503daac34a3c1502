-- What feed_snapshot_reconciliation returns, stated in DuckDB SQL over views named after the input tables.
WITH w AS (
  SELECT * FROM subscriber_changes WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC, received_at ASC, op NULLS FIRST, source_system NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), single AS (
  SELECT customer_id, any_value(customer_status) AS customer_status, any_value(gender) AS gender, any_value(age) AS age, any_value(married) AS married, any_value(number_of_dependents) AS number_of_dependents, any_value(city) AS city, any_value(number_of_referrals) AS number_of_referrals, any_value(tenure_in_months) AS tenure_in_months, any_value(offer) AS offer, any_value(phone_service) AS phone_service, any_value(internet_service) AS internet_service, any_value(internet_type) AS internet_type, any_value(premium_tech_support) AS premium_tech_support, any_value(contract) AS contract, any_value(payment_method) AS payment_method, any_value(monthly_charge) AS monthly_charge, any_value(total_revenue) AS total_revenue, any_value(churn_category) AS churn_category, any_value(churn_reason) AS churn_reason
  FROM subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1
), j AS (
  SELECT (s.customer_status IS DISTINCT FROM w.customer_status)::INT AS customer_status, (s.gender IS DISTINCT FROM w.gender)::INT AS gender, (s.age IS DISTINCT FROM w.age)::INT AS age, (s.married IS DISTINCT FROM w.married)::INT AS married, (s.number_of_dependents IS DISTINCT FROM w.number_of_dependents)::INT AS number_of_dependents, (s.city IS DISTINCT FROM w.city)::INT AS city, (s.number_of_referrals IS DISTINCT FROM w.number_of_referrals)::INT AS number_of_referrals, (s.tenure_in_months IS DISTINCT FROM w.tenure_in_months)::INT AS tenure_in_months, (s.offer IS DISTINCT FROM w.offer)::INT AS offer, (s.phone_service IS DISTINCT FROM w.phone_service)::INT AS phone_service, (s.internet_service IS DISTINCT FROM w.internet_service)::INT AS internet_service, (s.internet_type IS DISTINCT FROM w.internet_type)::INT AS internet_type, (s.premium_tech_support IS DISTINCT FROM w.premium_tech_support)::INT AS premium_tech_support, (s.contract IS DISTINCT FROM w.contract)::INT AS contract, (s.payment_method IS DISTINCT FROM w.payment_method)::INT AS payment_method, (s.monthly_charge IS DISTINCT FROM w.monthly_charge)::INT AS monthly_charge, (s.total_revenue IS DISTINCT FROM w.total_revenue)::INT AS total_revenue, (s.churn_category IS DISTINCT FROM w.churn_category)::INT AS churn_category, (s.churn_reason IS DISTINCT FROM w.churn_reason)::INT AS churn_reason
  FROM single s JOIN w USING (customer_id) WHERE w.op = 'upsert'
), t AS (
  SELECT count(*)::HUGEINT AS n, coalesce(sum(customer_status), 0)::HUGEINT AS customer_status, coalesce(sum(gender), 0)::HUGEINT AS gender, coalesce(sum(age), 0)::HUGEINT AS age, coalesce(sum(married), 0)::HUGEINT AS married, coalesce(sum(number_of_dependents), 0)::HUGEINT AS number_of_dependents, coalesce(sum(city), 0)::HUGEINT AS city, coalesce(sum(number_of_referrals), 0)::HUGEINT AS number_of_referrals, coalesce(sum(tenure_in_months), 0)::HUGEINT AS tenure_in_months, coalesce(sum(offer), 0)::HUGEINT AS offer, coalesce(sum(phone_service), 0)::HUGEINT AS phone_service, coalesce(sum(internet_service), 0)::HUGEINT AS internet_service, coalesce(sum(internet_type), 0)::HUGEINT AS internet_type, coalesce(sum(premium_tech_support), 0)::HUGEINT AS premium_tech_support, coalesce(sum(contract), 0)::HUGEINT AS contract, coalesce(sum(payment_method), 0)::HUGEINT AS payment_method, coalesce(sum(monthly_charge), 0)::HUGEINT AS monthly_charge, coalesce(sum(total_revenue), 0)::HUGEINT AS total_revenue, coalesce(sum(churn_category), 0)::HUGEINT AS churn_category, coalesce(sum(churn_reason), 0)::HUGEINT AS churn_reason FROM j
)
SELECT column_name, cmp::BIGINT AS customers_compared, d::BIGINT AS differing,
       CASE WHEN cmp = 0 THEN NULL ELSE ((2 * d * 10000 + cmp) // (2 * cmp))::DOUBLE / 100.0 END AS differing_pct
FROM (
  SELECT 'customer_status' AS column_name, n AS cmp, customer_status AS d FROM t
  UNION ALL SELECT 'gender' AS column_name, n AS cmp, gender AS d FROM t
  UNION ALL SELECT 'age' AS column_name, n AS cmp, age AS d FROM t
  UNION ALL SELECT 'married' AS column_name, n AS cmp, married AS d FROM t
  UNION ALL SELECT 'number_of_dependents' AS column_name, n AS cmp, number_of_dependents AS d FROM t
  UNION ALL SELECT 'city' AS column_name, n AS cmp, city AS d FROM t
  UNION ALL SELECT 'number_of_referrals' AS column_name, n AS cmp, number_of_referrals AS d FROM t
  UNION ALL SELECT 'tenure_in_months' AS column_name, n AS cmp, tenure_in_months AS d FROM t
  UNION ALL SELECT 'offer' AS column_name, n AS cmp, offer AS d FROM t
  UNION ALL SELECT 'phone_service' AS column_name, n AS cmp, phone_service AS d FROM t
  UNION ALL SELECT 'internet_service' AS column_name, n AS cmp, internet_service AS d FROM t
  UNION ALL SELECT 'internet_type' AS column_name, n AS cmp, internet_type AS d FROM t
  UNION ALL SELECT 'premium_tech_support' AS column_name, n AS cmp, premium_tech_support AS d FROM t
  UNION ALL SELECT 'contract' AS column_name, n AS cmp, contract AS d FROM t
  UNION ALL SELECT 'payment_method' AS column_name, n AS cmp, payment_method AS d FROM t
  UNION ALL SELECT 'monthly_charge' AS column_name, n AS cmp, monthly_charge AS d FROM t
  UNION ALL SELECT 'total_revenue' AS column_name, n AS cmp, total_revenue AS d FROM t
  UNION ALL SELECT 'churn_category' AS column_name, n AS cmp, churn_category AS d FROM t
  UNION ALL SELECT 'churn_reason' AS column_name, n AS cmp, churn_reason AS d FROM t
)
