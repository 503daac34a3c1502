-- What busiest_customers returns, stated in DuckDB SQL over views named after the input tables.
-- Timestamps are returned as UTC wall-clock values.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
)
SELECT customer_id, count(*)::BIGINT AS changes,
       min(changed_at) AT TIME ZONE 'UTC' AS first_change, max(changed_at) AT TIME ZONE 'UTC' AS last_change,
       count(DISTINCT source_system)::BIGINT AS sources
FROM u GROUP BY customer_id
ORDER BY changes DESC, customer_id COLLATE "C" ASC
LIMIT 20
