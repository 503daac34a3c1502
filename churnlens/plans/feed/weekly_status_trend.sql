-- What weekly_status_trend returns, stated in DuckDB SQL over views named after the input tables.
WITH u AS (SELECT * FROM subscriber_changes WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')),
b AS (SELECT min(changed_at) AS lo, max(changed_at) AS hi FROM u),
cuts AS (
  SELECT unnest(generate_series(date_trunc('week', lo AT TIME ZONE 'UTC') + INTERVAL 7 DAY,
                                date_trunc('week', hi AT TIME ZONE 'UTC') + INTERVAL 7 DAY,
                                INTERVAL 7 DAY)) AS as_of
  FROM b WHERE lo IS NOT NULL
), w AS (
  SELECT cuts.as_of, u.* FROM cuts JOIN u ON (u.changed_at AT TIME ZONE 'UTC') < cuts.as_of
  QUALIFY row_number() OVER (PARTITION BY cuts.as_of, u.customer_id ORDER BY changed_at DESC, change_id DESC, received_at ASC, op NULLS FIRST, source_system NULLS FIRST, customer_status NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, married NULLS FIRST, number_of_dependents NULLS FIRST, city NULLS FIRST, number_of_referrals NULLS FIRST, tenure_in_months NULLS FIRST, offer NULLS FIRST, phone_service NULLS FIRST, internet_service NULLS FIRST, internet_type NULLS FIRST, premium_tech_support NULLS FIRST, contract NULLS FIRST, payment_method NULLS FIRST, monthly_charge NULLS FIRST, total_revenue NULLS FIRST, churn_category NULLS FIRST, churn_reason NULLS FIRST) = 1
), t AS (
  SELECT cuts.as_of, s.customer_id, s.customer_status FROM cuts CROSS JOIN subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.as_of = cuts.as_of AND w.customer_id = s.customer_id)
  UNION ALL
  SELECT as_of, customer_id, customer_status FROM w WHERE op = 'upsert'
), g AS (
  SELECT as_of, count(DISTINCT customer_id) AS n,
         count(DISTINCT CASE WHEN customer_status = 'Churned' THEN customer_id END) AS ch,
         count(DISTINCT CASE WHEN customer_status = 'Stayed' THEN customer_id END) AS st
  FROM t GROUP BY as_of
)
SELECT cuts.as_of, coalesce(n, 0)::BIGINT AS customers, coalesce(ch, 0)::BIGINT AS churned,
       coalesce(st, 0)::BIGINT AS stayed, CASE WHEN (coalesce(n, 0)::HUGEINT) IS NULL OR (coalesce(n, 0)::HUGEINT) = 0 THEN NULL ELSE (sign(coalesce(ch, 0)::HUGEINT) * sign(coalesce(n, 0)::HUGEINT) * ((2 * abs(coalesce(ch, 0)::HUGEINT) * 100 * 100 + abs(coalesce(n, 0)::HUGEINT)) // (2 * abs(coalesce(n, 0)::HUGEINT))))::DOUBLE / 100.0 END AS churn_rate_pct
FROM cuts LEFT JOIN g ON g.as_of = cuts.as_of
