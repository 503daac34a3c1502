-- What revenue_at_churn_by_month returns, stated in DuckDB SQL over the view subscriber_changes.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), up AS (
  SELECT *, lag(customer_status) OVER w AS prev_status, row_number() OVER w > 1 AS has_prev
  FROM u WHERE op = 'upsert'
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
), ev AS (
  SELECT * FROM up
  WHERE customer_status = 'Churned' AND NOT (has_prev AND coalesce(prev_status = 'Churned', false))
), g AS (
  SELECT date_trunc('month', changed_at AT TIME ZONE 'UTC') AS month_start, contract, count(*) AS n,
         count(DISTINCT customer_id) AS c, sum(total_revenue)::DECIMAL(22,2) AS rev
  FROM ev GROUP BY ALL
), s AS (SELECT g.*, sum(n) OVER (PARTITION BY month_start) AS t FROM g)
SELECT month_start, contract, n::BIGINT AS churn_events, c::BIGINT AS customers, rev AS revenue_at_churn,
       CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 10 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 10.0 END AS share_pct
FROM s
