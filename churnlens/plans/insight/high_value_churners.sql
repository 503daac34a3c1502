-- What high_value_churners returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
SELECT customer_id, city, tenure_in_months, contract, total_revenue, churn_category, churn_reason
FROM subscribers
WHERE customer_status = 'Churned' AND customer_id IS NOT NULL AND total_revenue IS NOT NULL
ORDER BY total_revenue DESC, customer_id COLLATE "C" ASC, customer_status ASC NULLS FIRST, gender ASC NULLS FIRST,
         age ASC NULLS FIRST, married ASC NULLS FIRST, number_of_dependents ASC NULLS FIRST, city ASC NULLS FIRST,
         number_of_referrals ASC NULLS FIRST, tenure_in_months ASC NULLS FIRST, offer ASC NULLS FIRST,
         phone_service ASC NULLS FIRST, internet_service ASC NULLS FIRST, internet_type ASC NULLS FIRST,
         premium_tech_support ASC NULLS FIRST, contract ASC NULLS FIRST, payment_method ASC NULLS FIRST,
         monthly_charge ASC NULLS FIRST, churn_category ASC NULLS FIRST, churn_reason ASC NULLS FIRST
LIMIT 100
