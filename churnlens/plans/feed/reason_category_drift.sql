-- What reason_category_drift returns, stated in DuckDB SQL over views named after the input tables.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), last_churn AS (
  SELECT customer_id, churn_category AS feed_category FROM u
  WHERE op = 'upsert' AND customer_status = 'Churned'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), single AS (
  SELECT customer_id, any_value(customer_status) AS st, any_value(churn_reason) AS reason,
         any_value(churn_category) AS cat
  FROM subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1
)
SELECT s.reason AS churn_reason, s.cat AS snapshot_category, l.feed_category, count(*)::BIGINT AS customers
FROM single s JOIN last_churn l USING (customer_id)
WHERE s.st = 'Churned' AND s.cat IS DISTINCT FROM l.feed_category
GROUP BY ALL
