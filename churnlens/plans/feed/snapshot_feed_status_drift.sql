-- What snapshot_feed_status_drift returns, stated in DuckDB SQL over views named after the input tables.
WITH w AS (
  SELECT * FROM subscriber_changes WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC, received_at ASC, op NULLS FIRST, source_system NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), single AS (
  SELECT customer_id, max(customer_status) AS old_status FROM subscribers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1
)
SELECT old_status,
       CASE WHEN w.op IS NULL THEN old_status WHEN w.op = 'delete' THEN 'Deleted' ELSE w.customer_status END AS new_status,
       count(*)::BIGINT AS customers
FROM single LEFT JOIN w ON w.customer_id = single.customer_id
GROUP BY ALL
