-- Revenue, MRR, ARR, previous MRR, churned revenue, ARPU and growth per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps
  FROM l GROUP BY tenant_id),
s AS (
  SELECT tenant_id,
    CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active' AND date >= cs), 0) AS DOUBLE) AS mrr,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active' AND date >= ps AND date < cs), 0) AS DOUBLE) AS previous_mrr,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'churned' AND date >= cs), 0) AS DOUBLE) AS churned_revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active'), 0) AS DOUBLE) AS active_revenue,
    count(DISTINCT user_id) FILTER (WHERE status = 'active') AS active_users
  FROM l JOIN a USING (tenant_id) GROUP BY tenant_id)
SELECT tenant_id, revenue, mrr, 12 * mrr AS arr, previous_mrr, churned_revenue,
  CASE WHEN active_users > 0 THEN active_revenue / active_users ELSE 0 END AS average_revenue_per_user,
  CASE WHEN previous_mrr > 0 THEN 100 * (mrr - previous_mrr) / previous_mrr ELSE 0 END AS monthly_growth_rate
FROM s
