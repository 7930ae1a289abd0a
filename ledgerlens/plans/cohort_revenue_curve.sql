-- Cumulative active revenue per cohort customer by months since the cohort month.
WITH l AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM payments
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
u AS (SELECT tenant_id, user_id, min(month) AS cohort_month FROM l GROUP BY ALL),
t AS (SELECT tenant_id, max(month) AS last_month FROM l GROUP BY ALL),
sz AS (SELECT tenant_id, cohort_month, CAST(count(*) AS BIGINT) AS cohort_users FROM u GROUP BY ALL),
sp AS (SELECT sz.*, CAST(o AS INTEGER) AS month_offset FROM sz JOIN t USING (tenant_id),
       range(0, (year(t.last_month) * 12 + month(t.last_month)) - (year(sz.cohort_month) * 12 + month(sz.cohort_month)) + 1) r(o)),
rv AS (SELECT l.tenant_id, u.cohort_month,
         CAST((year(l.month) * 12 + month(l.month)) - (year(u.cohort_month) * 12 + month(u.cohort_month)) AS INTEGER) AS month_offset,
         CAST(sum(coalesce(l.revenue, 0)) AS DOUBLE) AS revenue
       FROM l JOIN u USING (tenant_id, user_id) WHERE l.status = 'active' GROUP BY ALL)
SELECT sp.tenant_id, sp.cohort_month, sp.month_offset, sp.cohort_users, coalesce(rv.revenue, 0) AS revenue,
  sum(coalesce(rv.revenue, 0)) OVER (PARTITION BY sp.tenant_id, sp.cohort_month ORDER BY sp.month_offset) / sp.cohort_users AS cumulative_revenue_per_user
FROM sp LEFT JOIN rv USING (tenant_id, cohort_month, month_offset)
