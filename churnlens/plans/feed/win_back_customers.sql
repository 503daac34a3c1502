-- What win_back_customers returns, stated in DuckDB SQL over views named after the input tables.
-- Timestamps are returned as UTC wall-clock values.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), up AS (SELECT * FROM u WHERE op = 'upsert'),
c AS (
  SELECT c.customer_id, c.changed_at, c.change_id, c.churn_category,
         row_number() OVER (PARTITION BY c.customer_id ORDER BY c.changed_at, c.change_id) AS rk
  FROM up c
  WHERE c.customer_status = 'Churned' AND EXISTS (
    SELECT 1 FROM up s WHERE s.customer_id = c.customer_id AND s.customer_status = 'Stayed'
      AND (s.changed_at > c.changed_at OR (s.changed_at = c.changed_at AND s.change_id > c.change_id)))
), f AS (SELECT * FROM c WHERE rk = 1),
w AS (
  SELECT f.customer_id, f.changed_at AS churned_at, f.churn_category, s.changed_at AS won_back_at,
         row_number() OVER (PARTITION BY f.customer_id ORDER BY s.changed_at, s.change_id) AS rk
  FROM f JOIN up s ON s.customer_id = f.customer_id AND s.customer_status = 'Stayed'
   AND (s.changed_at > f.changed_at OR (s.changed_at = f.changed_at AND s.change_id > f.change_id))
)
SELECT customer_id, churned_at AT TIME ZONE 'UTC' AS churned_at, won_back_at AT TIME ZONE 'UTC' AS won_back_at,
       churn_category, ((epoch_us(won_back_at) - epoch_us(churned_at)) // 86400000000)::INTEGER AS days_away
FROM w WHERE rk = 1
