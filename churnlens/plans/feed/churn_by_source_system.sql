-- What churn_by_source_system returns, stated in DuckDB SQL over views named after the input tables.
-- Timestamps are returned as UTC wall-clock values.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), up AS (
  SELECT *, lag(customer_status) OVER w AS prev_status, row_number() OVER w > 1 AS has_prev
  FROM u WHERE op = 'upsert'
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
), g AS (
  SELECT source_system, count(*) AS n,
         count(CASE WHEN customer_status = 'Churned'
                     AND NOT (has_prev AND coalesce(prev_status = 'Churned', false)) THEN 1 END) AS ce,
         count(CASE WHEN customer_status = 'Stayed' AND has_prev AND prev_status = 'Churned' THEN 1 END) AS wb
  FROM up GROUP BY source_system
), s AS (SELECT g.*, sum(ce) OVER () AS t FROM g)
SELECT source_system, n::BIGINT AS upserts, ce::BIGINT AS churn_events, wb::BIGINT AS win_backs,
       CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(ce::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(ce::HUGEINT) * 100 * 100 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 100.0 END AS churn_share_pct
FROM s
