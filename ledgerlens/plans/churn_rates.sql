-- Customer, revenue and net churn rates and retention rate per tenant.
WITH l AS (SELECT *, coalesce(revenue, 0) AS rev FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps
  FROM l GROUP BY tenant_id),
lp AS (SELECT l.*, a.cs, a.ps FROM l JOIN a USING (tenant_id)),
pc AS (SELECT DISTINCT tenant_id, user_id FROM lp WHERE status = 'active' AND date >= ps AND date < cs),
retained AS (SELECT DISTINCT tenant_id, user_id FROM lp WHERE status = 'active' AND date >= cs),
kept AS (
  SELECT lp.tenant_id, sum(lp.rev) AS kept FROM lp
  JOIN pc USING (tenant_id, user_id) JOIN retained USING (tenant_id, user_id)
  WHERE lp.date >= lp.cs GROUP BY lp.tenant_id),
s AS (
  SELECT tenant_id,
    count(DISTINCT user_id) FILTER (WHERE status = 'churned' AND date >= cs) AS churned_users,
    count(DISTINCT user_id) FILTER (WHERE status = 'active' AND date < cs) AS base_users,
    CAST(coalesce(sum(rev) FILTER (WHERE status = 'churned' AND date >= cs), 0) AS DOUBLE) AS churned_rev,
    CAST(coalesce(sum(rev) FILTER (WHERE status = 'active' AND date < cs), 0) AS DOUBLE) AS base_rev,
    CAST(coalesce(sum(rev) FILTER (WHERE status = 'active' AND date >= ps AND date < cs), 0) AS DOUBLE) AS pr
  FROM lp GROUP BY tenant_id),
r AS (
  SELECT s.*, CASE WHEN base_users > 0 THEN 100.0 * churned_users / base_users ELSE 0 END AS ccr,
    CASE WHEN base_rev > 0 THEN 100 * churned_rev / base_rev ELSE 0 END AS rcr,
    greatest(0, CAST(coalesce(kept.kept, 0) AS DOUBLE) - pr) AS e
  FROM s LEFT JOIN kept USING (tenant_id))
SELECT tenant_id, ccr AS customer_churn_rate, rcr AS revenue_churn_rate,
  CASE WHEN pr > 0 THEN rcr - 100 * e / pr ELSE 0 END AS net_churn_rate,
  100 - ccr AS retention_rate
FROM r
