-- What charge_change_before_churn returns, stated in DuckDB SQL over the view subscriber_changes.
WITH u AS (
  SELECT * FROM subscriber_changes
  WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at, op, changed_at, customer_id, customer_status NULLS FIRST,
                             contract NULLS FIRST, monthly_charge NULLS FIRST) = 1
), up AS (
  SELECT *, lag(customer_status) OVER w AS prev_status, lag(monthly_charge) OVER w AS prev_charge,
         row_number() OVER w > 1 AS has_prev
  FROM u WHERE op = 'upsert'
  WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
), ev AS (
  SELECT * FROM up
  WHERE customer_status = 'Churned' AND NOT (has_prev AND coalesce(prev_status = 'Churned', false))
), g AS (
  SELECT contract, count(*)::HUGEINT AS n, count(monthly_charge - prev_charge)::HUGEINT AS cmp,
         count(*) FILTER (WHERE monthly_charge > prev_charge) AS rose,
         count(*) FILTER (WHERE monthly_charge < prev_charge) AS fell,
         count(*) FILTER (WHERE monthly_charge = prev_charge) AS same,
         (sum(monthly_charge - prev_charge) * 100)::HUGEINT AS dc
  FROM ev GROUP BY ALL
)
SELECT contract, n::BIGINT AS churn_events, cmp::BIGINT AS compared, rose::BIGINT AS rose, fell::BIGINT AS fell,
       same::BIGINT AS unchanged,
       CASE WHEN cmp = 0 THEN NULL ELSE ((2 * rose * 1000 + cmp) // (2 * cmp))::DOUBLE / 10.0 END AS rose_pct,
       CASE WHEN cmp = 0 THEN NULL ELSE (sign(dc) * ((2 * abs(dc) * 100 + cmp * 100) // (2 * cmp * 100)))::DOUBLE / 100.0 END AS avg_charge_change
FROM g
