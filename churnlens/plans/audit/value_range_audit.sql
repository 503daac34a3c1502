-- What value_range_audit returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
SELECT
  count(CASE WHEN monthly_charge < 0 THEN 1 END)::BIGINT AS negative_monthly_charge,
  count(CASE WHEN total_revenue < 0 THEN 1 END)::BIGINT AS negative_total_revenue,
  count(CASE WHEN age < 19 OR age > 100 THEN 1 END)::BIGINT AS age_out_of_range,
  count(CASE WHEN tenure_in_months < 1 THEN 1 END)::BIGINT AS tenure_out_of_range,
  count(CASE WHEN customer_status IS NOT NULL AND customer_status NOT IN ('Stayed', 'Churned', 'Joined') THEN 1 END)::BIGINT
    AS unknown_status,
  count(CASE WHEN customer_status IS DISTINCT FROM 'Churned'
              AND (churn_category IS NOT NULL OR churn_reason IS NOT NULL) THEN 1 END)::BIGINT
    AS churn_fields_on_non_churner
FROM subscribers
