-- Current-month customer churn rate per tenant and each customer's latest plan.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs FROM l GROUP BY ALL),
p AS (SELECT tenant_id, user_id, arg_max(plan_type, row_id) AS plan_type FROM l WHERE plan_type IS NOT NULL GROUP BY ALL),
u AS (SELECT l.tenant_id, l.user_id,
        coalesce(bool_or(l.status = 'active' AND l.date < a.cs), false) AS base,
        coalesce(bool_or(l.status = 'churned' AND l.date >= a.cs), false) AS churned
      FROM l JOIN a USING (tenant_id) GROUP BY ALL),
g AS (SELECT u.tenant_id, p.plan_type, CAST(count(*) FILTER (WHERE base) AS BIGINT) AS base_customers,
        CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned_customers
      FROM u LEFT JOIN p USING (tenant_id, user_id) GROUP BY ALL)
SELECT tenant_id, plan_type, base_customers, churned_customers,
  CASE WHEN base_customers > 0 THEN 100.0 * churned_customers / base_customers ELSE 0 END AS churn_rate
FROM g WHERE base_customers > 0 OR churned_customers > 0
