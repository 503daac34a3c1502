-- What the contract_value report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
SELECT contract, count(customer_id)::BIGINT AS total_customers,
       CASE WHEN count(tenure_in_months) = 0 THEN NULL ELSE (sign(sum(tenure_in_months)) * (abs(sum(tenure_in_months)::HUGEINT) // count(tenure_in_months)))::DOUBLE END AS avg_tenure_months,
       CASE WHEN count(monthly_charge) = 0 THEN NULL ELSE (sign(sum(monthly_charge)) * ((2 * abs((sum(monthly_charge) * 100)::HUGEINT) + count(monthly_charge)) // (2 * count(monthly_charge))))::DOUBLE / 100.0 END AS avg_monthly_charge,
       CASE WHEN count(total_revenue) = 0 THEN NULL ELSE (sign(sum(total_revenue)) * ((2 * abs((sum(total_revenue) * 100)::HUGEINT) + count(total_revenue)) // (2 * count(total_revenue))))::DOUBLE / 100.0 END AS avg_lifetime_revenue,
       CASE WHEN count(number_of_referrals) = 0 THEN NULL ELSE (sign(sum(number_of_referrals)) * (abs(sum(number_of_referrals)::HUGEINT) // count(number_of_referrals)))::DOUBLE END AS avg_referrals
FROM subscribers GROUP BY contract
ORDER BY avg_lifetime_revenue DESC NULLS LAST, contract ASC NULLS FIRST
