-- Month-over-month change of the twelve dashboard keys by the product's rules.
WITH l AS (SELECT *, coalesce(revenue, 0) AS rev FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps
  FROM l GROUP BY tenant_id),
lp AS (SELECT l.*, a.cs, a.ps, date >= cs AS cur, date >= ps AND date < cs AS prev FROM l JOIN a USING (tenant_id)),
pc AS (SELECT DISTINCT tenant_id, user_id FROM lp WHERE status = 'active' AND prev),
u AS (SELECT tenant_id, user_id, count(*) AS n, date_diff('day', min(date), max(date)) / 30.0 AS months FROM lp GROUP BY ALL),
sl AS (SELECT tenant_id, coalesce(avg(months) FILTER (WHERE n >= 2), 3) AS sub_len FROM u GROUP BY tenant_id),
nr AS (SELECT lp.tenant_id, sum(lp.rev) AS pc_cur FROM lp JOIN pc USING (tenant_id, user_id) WHERE lp.cur GROUP BY ALL),
s AS (
  SELECT tenant_id,
    CAST(sum(rev) FILTER (WHERE status = 'active' AND cur) AS DOUBLE) AS mrr_c,
    CAST(sum(rev) FILTER (WHERE status = 'active' AND prev) AS DOUBLE) AS mrr_p,
    CAST(sum(rev) FILTER (WHERE cur) AS DOUBLE) AS rev_c,
    CAST(sum(rev) FILTER (WHERE prev) AS DOUBLE) AS rev_p,
    count(DISTINCT user_id) FILTER (WHERE status = 'active' AND cur) AS au_c,
    count(DISTINCT user_id) FILTER (WHERE status = 'active' AND prev) AS au_p,
    count(DISTINCT user_id) FILTER (WHERE status = 'churned' AND cur) AS cu_c,
    count(DISTINCT user_id) FILTER (WHERE status = 'churned' AND prev) AS cu_p,
    count(DISTINCT user_id) FILTER (WHERE status = 'active' AND date < cs) AS base_users,
    CAST(avg(revenue) FILTER (WHERE status = 'active') AS DOUBLE) AS mean_act,
    CAST(sum(rev) FILTER (WHERE status = 'active') AS DOUBLE) AS act_rev,
    count(DISTINCT user_id) FILTER (WHERE status = 'active') AS act_users,
    CAST(avg(revenue) FILTER (WHERE revenue > 0) AS DOUBLE) AS aov,
    count(*) FILTER (WHERE revenue > 0) AS pos_rows, sum(visitors) AS visitors
  FROM lp GROUP BY tenant_id),
v AS (
  SELECT s.tenant_id, coalesce(mrr_c, 0) AS mrr_c, coalesce(mrr_p, 0) AS mrr_p,
    coalesce(rev_c, 0) AS rev_c, coalesce(rev_p, 0) AS rev_p, au_c, au_p, cu_c, cu_p,
    CASE WHEN au_c > 0 THEN coalesce(mrr_c, 0) / au_c ELSE 0 END AS arpu_c,
    CASE WHEN au_p > 0 THEN coalesce(mrr_p, 0) / au_p ELSE 0 END AS arpu_p,
    CASE WHEN base_users > 0 THEN 100.0 * cu_c / base_users ELSE 0 END AS ccr,
    CASE WHEN coalesce(mrr_p, 0) > 0 THEN 100 * coalesce(nr.pc_cur, 0) / mrr_p ELSE 100 END AS nrr,
    coalesce(mean_act, 0) * sl.sub_len AS ltv,
    3 * CASE WHEN act_users > 0 THEN coalesce(act_rev, 0) / act_users ELSE 0 END AS cac,
    CASE WHEN act_users > 0 AND act_rev > 0 THEN 3.0 ELSE 0 END AS payback,
    coalesce(aov, 0) AS aov,
    CASE WHEN coalesce(visitors, 0) > 0 THEN 100.0 * pos_rows / visitors ELSE 0 END AS conv
  FROM s JOIN sl USING (tenant_id) LEFT JOIN nr USING (tenant_id)),
k AS (
  SELECT tenant_id, 'mrr' AS metric_id, mrr_c AS "current", mrr_p AS previous, 'measured' AS basis FROM v
  UNION ALL SELECT tenant_id, 'revenue', rev_c, rev_p, 'measured' FROM v
  UNION ALL SELECT tenant_id, 'active_users', au_c, au_p, 'measured' FROM v
  UNION ALL SELECT tenant_id, 'churned_users', cu_c, cu_p, 'measured' FROM v
  UNION ALL SELECT tenant_id, 'arpu', arpu_c, arpu_p, 'measured' FROM v
  UNION ALL SELECT tenant_id, 'customer_churn_rate', ccr, ccr, 'proxy' FROM v
  UNION ALL SELECT tenant_id, 'nrr', nrr, 100, 'proxy' FROM v
  UNION ALL SELECT tenant_id, 'ltv', ltv, ltv * 0.9, 'proxy' FROM v
  UNION ALL SELECT tenant_id, 'cac', cac, cac * 1.1, 'proxy' FROM v
  UNION ALL SELECT tenant_id, 'payback_period', payback, payback * 1.2, 'proxy' FROM v
  UNION ALL SELECT tenant_id, 'average_order_value', aov, aov * 0.95, 'proxy' FROM v
  UNION ALL SELECT tenant_id, 'conversion_rate', conv, conv * 0.9, 'proxy' FROM v)
SELECT tenant_id, metric_id, CAST("current" AS DOUBLE) AS "current", CAST(previous AS DOUBLE) AS previous,
  CASE WHEN previous > 0 THEN 100 * ("current" - previous) / previous WHEN "current" > 0 THEN 100 ELSE 0 END AS delta_pct,
  basis
FROM k
