-- What the churn_revenue_loss report returns, stated in DuckDB SQL over the view subscribers.
-- Rounded figures use integer arithmetic so they are exact.
WITH a AS (
  SELECT sum(total_revenue) AS rev, count(customer_id) AS n,
         (sum(monthly_charge) * 100)::HUGEINT AS cc, count(monthly_charge)::HUGEINT AS nc
  FROM subscribers WHERE customer_status = 'Churned'
)
SELECT ceil(rev)::BIGINT AS total_revenue_lost, n::BIGINT AS total_churned_customers,
       CASE WHEN nc = 0 THEN NULL
            WHEN cc >= 0 THEN ((cc + 100 * nc - 1) // (100 * nc))::BIGINT
            ELSE (-((-cc) // (100 * nc)))::BIGINT END AS avg_monthly_charge_churner
FROM a
