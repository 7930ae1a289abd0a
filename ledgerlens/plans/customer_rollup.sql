-- One row per customer of each tenant with counts, dates, status flags and period revenue.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps
  FROM l GROUP BY tenant_id)
SELECT tenant_id, user_id,
  CAST(count(*) AS BIGINT) AS n_rows, min(date) AS first_date, max(date) AS last_date,
  coalesce(bool_or(status = 'active'), false) AS has_active,
  coalesce(bool_or(status = 'churned'), false) AS has_churned,
  coalesce(bool_or(status = 'trial'), false) AS has_trial,
  CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue_total,
  CAST(coalesce(sum(revenue) FILTER (WHERE date >= cs), 0) AS DOUBLE) AS revenue_current,
  CAST(coalesce(sum(revenue) FILTER (WHERE date >= ps AND date < cs), 0) AS DOUBLE) AS revenue_previous,
  CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active' AND date >= ps AND date < cs), 0) AS DOUBLE) AS active_revenue_previous,
  coalesce(bool_or(status = 'active' AND date >= cs), false) AS active_current,
  max(last_activity_date) AS last_activity_date
FROM l JOIN a USING (tenant_id)
GROUP BY tenant_id, user_id
