-- Spend per new lead, won lead and new payer, ROI and CAC payback per tenant and month.
WITH s AS (SELECT tenant_id, CAST(date_trunc('month', day) AS DATE) AS m, CAST(sum(amount) AS DOUBLE) AS spend
           FROM ad_spend WHERE amount IS NOT NULL GROUP BY ALL),
st AS (SELECT tenant_id, lead_id, lower(trim(stage)) AS stage, ts FROM lead_stages WHERE ts IS NOT NULL),
nl AS (SELECT tenant_id, m, count(*) AS n FROM (SELECT tenant_id, lead_id, CAST(date_trunc('month', min(ts)) AS DATE) AS m
       FROM st WHERE stage = 'lead' GROUP BY ALL) GROUP BY ALL),
wl AS (SELECT tenant_id, m, count(*) AS n FROM (SELECT tenant_id, lead_id, CAST(date_trunc('month', min(ts)) AS DATE) AS m
       FROM st WHERE stage = 'closed_won' GROUP BY ALL) GROUP BY ALL),
l AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS m FROM payments
      WHERE user_id IS NOT NULL AND date IS NOT NULL AND status = 'active'),
fp AS (SELECT tenant_id, user_id, CAST(date_trunc('month', min(date)) AS DATE) AS m FROM l WHERE revenue > 0 GROUP BY ALL),
np AS (SELECT fp.tenant_id, fp.m, count(DISTINCT fp.user_id) AS n, CAST(coalesce(sum(coalesce(l.revenue, 0)), 0) AS DOUBLE) AS rev
       FROM fp LEFT JOIN l ON l.tenant_id = fp.tenant_id AND l.user_id = fp.user_id AND l.m = fp.m GROUP BY ALL),
mo AS (SELECT tenant_id, m, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS rev, count(DISTINCT user_id) AS users FROM l GROUP BY ALL),
k AS (SELECT tenant_id, m FROM s UNION SELECT tenant_id, m FROM nl UNION SELECT tenant_id, m FROM wl UNION SELECT tenant_id, m FROM np),
j AS (SELECT k.tenant_id, k.m AS month_start, coalesce(s.spend, 0) AS spend, CAST(coalesce(nl.n, 0) AS BIGINT) AS new_leads,
        CAST(coalesce(wl.n, 0) AS BIGINT) AS won_leads, CAST(coalesce(np.n, 0) AS BIGINT) AS new_payers,
        coalesce(np.rev, 0) AS new_payer_revenue,
        CASE WHEN mo.users > 0 THEN mo.rev / mo.users END AS arpu
      FROM k LEFT JOIN s USING (tenant_id, m) LEFT JOIN nl USING (tenant_id, m) LEFT JOIN wl USING (tenant_id, m)
      LEFT JOIN np USING (tenant_id, m) LEFT JOIN mo USING (tenant_id, m))
SELECT tenant_id, month_start, spend, new_leads, won_leads, new_payers, new_payer_revenue,
  CASE WHEN new_leads <> 0 THEN spend / new_leads END AS cost_per_lead,
  CASE WHEN won_leads <> 0 THEN spend / won_leads END AS cost_per_won,
  CASE WHEN new_payers <> 0 THEN spend / new_payers END AS cac,
  CASE WHEN spend <> 0 THEN 100 * (new_payer_revenue - spend) / spend END AS roi,
  CASE WHEN new_payers <> 0 AND arpu IS NOT NULL AND arpu <> 0 THEN (spend / new_payers) / arpu END AS payback_months
FROM j
