-- What subscriber_quality_gate returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH r AS (
  SELECT customer_id, customer_status, monthly_charge, total_revenue, tenure_in_months,
         count(*) OVER (PARTITION BY customer_id, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason) AS row_copies,
         CASE WHEN customer_id IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY customer_id) END AS id_rows
  FROM subscribers
), issues AS (
  SELECT customer_id, row_copies, unnest([
    CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
    CASE WHEN id_rows > 1 THEN 'repeated_customer_id' END,
    CASE WHEN customer_status IS NULL OR customer_status NOT IN ('Stayed', 'Churned', 'Joined') THEN 'bad_status' END,
    CASE WHEN monthly_charge IS NULL THEN 'null_monthly_charge' END,
    CASE WHEN total_revenue IS NULL THEN 'null_total_revenue' END,
    CASE WHEN tenure_in_months IS NULL THEN 'null_tenure' END]) AS issue
  FROM r
)
SELECT customer_id, issue, row_copies::BIGINT AS row_copies FROM issues WHERE issue IS NOT NULL
