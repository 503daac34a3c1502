-- What churner_reason_codes returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
SELECT s.customer_id, s.churn_category, s.churn_reason, r.reason_code::INTEGER AS reason_code,
       r.category_description,
       CASE WHEN r.churn_reason IS NULL THEN NULL
            ELSE r.churn_category IS NOT DISTINCT FROM s.churn_category END AS category_matches
FROM subscribers s LEFT JOIN churn_reasons r ON r.churn_reason = s.churn_reason
WHERE s.customer_status = 'Churned'
