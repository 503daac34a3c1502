-- What subscriber_load returns, stated in DuckDB SQL over views named after the input tables.
SELECT customer_id, customer_status, gender, age, married, number_of_dependents, city, number_of_referrals, tenure_in_months, offer, phone_service, internet_service, internet_type, premium_tech_support, contract, payment_method, monthly_charge, total_revenue, churn_category, churn_reason FROM subscribers
