-- What cohort_retention_by_join_week returns, stated in DuckDB SQL over the view subscriber_changes:
-- each cohort customer's state at each boundary is found directly from their latest earlier change.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op NULLS FIRST, changed_at NULLS FIRST, source_system NULLS FIRST, customer_id NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), t AS (
  SELECT customer_id, change_id, op, customer_status, changed_at AT TIME ZONE 'UTC' AS ts FROM u
), first_upsert AS (
  SELECT * FROM t WHERE op = 'upsert'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts, change_id) = 1
), cohort AS (
  SELECT customer_id, date_trunc('week', ts) AS cw FROM first_upsert WHERE customer_status = 'Joined'
), last_b AS (
  SELECT date_trunc('week', max(ts)) + INTERVAL 7 DAY AS lb FROM t
), grid AS (
  SELECT customer_id, cw, unnest(generate_series(cw + INTERVAL 7 DAY, lb, INTERVAL 7 DAY)) AS b
  FROM cohort, last_b
), state AS (
  SELECT g.customer_id, g.cw, g.b, (t.op = 'delete' OR coalesce(t.customer_status = 'Churned', false)) AS lost
  FROM grid g JOIN t ON t.customer_id = g.customer_id AND t.ts < g.b
  QUALIFY row_number() OVER (PARTITION BY g.customer_id, g.b ORDER BY t.ts DESC, t.change_id DESC) = 1
)
SELECT cw AS cohort_week, b AS week_start, (date_diff('day', cw, b) // 7)::INTEGER AS weeks_since_join,
       count(*)::BIGINT AS cohort_customers, count(*) FILTER (WHERE NOT lost)::BIGINT AS retained_customers,
       ((2 * count(*) FILTER (WHERE NOT lost) * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS retention_pct
FROM state GROUP BY ALL
