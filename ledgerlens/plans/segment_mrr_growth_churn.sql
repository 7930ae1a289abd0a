-- Current MRR, previous MRR, MRR growth and customer churn rate per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, max(date) AS t, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps
  FROM l GROUP BY tenant_id),
s AS (
  SELECT tenant_id, any_value(t) AS as_of_date,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active' AND date >= cs), 0) AS DOUBLE) AS mrr,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active' AND date >= ps AND date < cs), 0) AS DOUBLE) AS previous_mrr,
    count(DISTINCT user_id) FILTER (WHERE status = 'churned' AND date >= cs) AS churned,
    count(DISTINCT user_id) FILTER (WHERE status = 'active' AND date < cs) AS base
  FROM l JOIN a USING (tenant_id) GROUP BY tenant_id)
SELECT tenant_id, as_of_date, mrr, previous_mrr,
  CASE WHEN previous_mrr > 0 THEN 100 * (mrr - previous_mrr) / previous_mrr ELSE 0 END AS monthly_growth_rate,
  CASE WHEN base > 0 THEN 100.0 * churned / base ELSE 0 END AS customer_churn_rate
FROM s
