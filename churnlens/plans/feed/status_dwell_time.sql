-- What status_dwell_time returns, stated in DuckDB SQL over the view subscriber_changes.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), s AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to FROM u
), c AS (
  SELECT customer_status, contract, customer_id,
         (epoch_us(valid_to) - epoch_us(changed_at))::HUGEINT AS span
  FROM s WHERE op = 'upsert' AND valid_to IS NOT NULL
), g AS (
  SELECT customer_status, contract, count(*)::HUGEINT AS n, count(DISTINCT customer_id) AS cu,
         sum(span) AS tot, max(span) AS longest
  FROM c GROUP BY ALL
)
SELECT customer_status, contract, n::BIGINT AS stays, cu::BIGINT AS customers,
       ((2 * tot * 100 + n * 86400000000) // (2 * n * 86400000000))::DOUBLE / 100.0 AS avg_days,
       (longest // 86400000000)::BIGINT AS max_days
FROM g
