-- Average subscription length, LTV and the proxy CAC, LTV/CAC and payback per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
u AS (SELECT tenant_id, user_id, count(*) AS n, date_diff('day', min(date), max(date)) / 30.0 AS months
      FROM l GROUP BY tenant_id, user_id),
sl AS (SELECT tenant_id, coalesce(avg(months) FILTER (WHERE n >= 2), 3) AS sub_len FROM u GROUP BY tenant_id),
s AS (
  SELECT tenant_id,
    coalesce(CAST(avg(revenue) FILTER (WHERE status = 'active') AS DOUBLE), 0) AS mean_rev,
    CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active'), 0) AS DOUBLE) AS act_rev,
    count(DISTINCT user_id) FILTER (WHERE status = 'active') AS act_users
  FROM l GROUP BY tenant_id),
r AS (
  SELECT s.tenant_id, sl.sub_len, s.mean_rev * sl.sub_len AS ltv,
    CASE WHEN act_users > 0 THEN act_rev / act_users ELSE 0 END AS arpu
  FROM s JOIN sl USING (tenant_id))
SELECT tenant_id, sub_len AS average_subscription_length, ltv, 3 * arpu AS cac,
  CASE WHEN 3 * arpu > 0 THEN ltv / (3 * arpu) ELSE 0 END AS ltv_cac_ratio,
  CASE WHEN arpu > 0 THEN 3 * arpu / arpu ELSE 0 END AS payback_period
FROM r
