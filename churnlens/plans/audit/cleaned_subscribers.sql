-- What cleaned_subscribers returns, stated in DuckDB SQL over views named after the input tables.
WITH survivors AS (
  SELECT * FROM subscribers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tenure_in_months DESC NULLS LAST, total_revenue DESC NULLS LAST, customer_status DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, married DESC NULLS LAST, number_of_dependents DESC NULLS LAST, city DESC NULLS LAST, number_of_referrals DESC NULLS LAST, offer DESC NULLS LAST, phone_service DESC NULLS LAST, internet_service DESC NULLS LAST, internet_type DESC NULLS LAST, premium_tech_support DESC NULLS LAST, contract DESC NULLS LAST, payment_method DESC NULLS LAST, monthly_charge DESC NULLS LAST, churn_category DESC NULLS LAST, churn_reason DESC NULLS LAST) = 1
), trimmed AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS spelling, count(*) AS n FROM subscribers WHERE city IS NOT NULL GROUP BY 1
), spellings AS (
  SELECT lower(spelling) AS folded, spelling FROM trimmed
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1
)
SELECT s.customer_id, s.customer_status, s.gender, s.age, s.married, s.number_of_dependents, p.spelling AS city, s.number_of_referrals, s.tenure_in_months, s.offer, s.phone_service, s.internet_service, s.internet_type, s.premium_tech_support, s.contract, s.payment_method, s.monthly_charge, s.total_revenue, coalesce(r.churn_category, s.churn_category) AS churn_category, s.churn_reason
FROM survivors s
LEFT JOIN spellings p ON p.folded = lower(regexp_replace(s.city, '^\s+|\s+$', '', 'g'))
LEFT JOIN churn_reasons r ON r.churn_reason = s.churn_reason
