-- What redelivery_by_source returns, stated in DuckDB SQL over views named after the input tables.
-- Timestamps are returned as UTC wall-clock values.
WITH v AS (
  SELECT change_id, op, changed_at, received_at, source_system, customer_id, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason, count(*) AS copies FROM subscriber_changes GROUP BY ALL
), c AS (
  SELECT source_system, change_id, sum(copies) AS rows, count(*) AS versions,
         epoch_us(max(received_at)) - epoch_us(min(received_at)) AS gap_us
  FROM v GROUP BY source_system, change_id
)
SELECT source_system, count(*)::BIGINT AS changes, count(CASE WHEN rows > 1 THEN 1 END)::BIGINT AS redelivered,
       (sum(rows) - count(*))::BIGINT AS extra_deliveries,
       coalesce(max(CASE WHEN rows > 1 THEN gap_us // 1000000 END), 0)::BIGINT AS max_gap_seconds,
       sum(rows - versions)::BIGINT AS exact_copies
FROM c GROUP BY source_system
