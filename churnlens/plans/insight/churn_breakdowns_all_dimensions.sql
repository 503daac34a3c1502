-- What churn_breakdowns_all_dimensions returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH c AS (SELECT * FROM subscribers WHERE customer_status = 'Churned'),
long AS (
  SELECT 'age_group' AS dimension, (CASE WHEN age <= 30 THEN '19–30 yrs' WHEN age <= 40 THEN '31–40 yrs' WHEN age <= 50 THEN '41–50 yrs' WHEN age <= 60 THEN '51–60 yrs' ELSE '> 60 yrs' END)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'gender' AS dimension, (gender)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'married' AS dimension, (married)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'dependents' AS dimension, (CASE WHEN number_of_dependents > 0 THEN 'Has Dependents' ELSE 'No Dependents' END)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'referral_status' AS dimension, (CASE WHEN number_of_referrals > 0 THEN 'Gave Referrals' ELSE 'No Referrals' END)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'contract' AS dimension, (contract)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'offer' AS dimension, (offer)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'internet_type' AS dimension, (internet_type)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'premium_tech_support' AS dimension, (premium_tech_support)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'phone_service' AS dimension, (phone_service)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'internet_service' AS dimension, (internet_service)::VARCHAR AS segment, customer_id FROM c
  UNION ALL
  SELECT 'tenure_band' AS dimension, (CASE WHEN tenure_in_months <= 6 THEN '0–6 months' WHEN tenure_in_months <= 12 THEN '7–12 months' WHEN tenure_in_months <= 24 THEN '1–2 years' ELSE '> 2 years' END)::VARCHAR AS segment, customer_id FROM c
), g AS (SELECT dimension, segment, count(customer_id) AS n FROM long GROUP BY dimension, segment),
s AS (SELECT g.*, sum(n) OVER (PARTITION BY dimension) AS t FROM g)
SELECT dimension, segment, n::BIGINT AS churned, CASE WHEN (t::HUGEINT) IS NULL OR (t::HUGEINT) = 0 THEN NULL ELSE (sign(n::HUGEINT) * sign(t::HUGEINT) * ((2 * abs(n::HUGEINT) * 100 * 10 + abs(t::HUGEINT)) // (2 * abs(t::HUGEINT))))::DOUBLE / 10.0 END AS churn_pct FROM s
