-- What reason_dictionary_check returns, stated in DuckDB SQL over views named after the input tables.
-- Rounded figures use integer arithmetic so they are exact.
WITH p AS (
  SELECT churn_reason, churn_category, count(*) AS rows
  FROM subscribers WHERE customer_status = 'Churned' AND churn_reason IS NOT NULL
  GROUP BY churn_reason, churn_category
)
SELECT p.churn_reason, p.churn_category, p.rows::BIGINT AS rows, r.churn_category AS listed_category
FROM p LEFT JOIN churn_reasons r ON r.churn_reason = p.churn_reason
WHERE NOT EXISTS (SELECT 1 FROM churn_reasons d
                  WHERE d.churn_reason = p.churn_reason AND d.churn_category = p.churn_category)
