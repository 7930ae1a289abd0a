-- Upgrade, downgrade, reactivation and trial conversion rates per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps
  FROM l GROUP BY tenant_id),
lp AS (SELECT l.*, a.cs, a.ps FROM l JOIN a USING (tenant_id)),
firstp AS (
  SELECT tenant_id, user_id, revenue AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id ORDER BY row_id) AS rn
    FROM lp WHERE status = 'active' AND date >= ps AND date < cs) WHERE rn = 1),
firstc AS (
  SELECT tenant_id, user_id, revenue AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id ORDER BY row_id) AS rn
    FROM lp WHERE status = 'active' AND date >= cs) WHERE rn = 1),
b AS (
  SELECT tenant_id, count(*) AS n, count(*) FILTER (WHERE c > p) AS up, count(*) FILTER (WHERE c < p) AS down
  FROM firstp JOIN firstc USING (tenant_id, user_id) GROUP BY tenant_id),
u AS (
  SELECT tenant_id, user_id, bool_or(status = 'active') AS act, bool_or(status = 'churned') AS chu,
         bool_or(status = 'trial') AS tri
  FROM l GROUP BY tenant_id, user_id),
r AS (
  SELECT tenant_id, count(*) FILTER (WHERE chu) AS chu, count(*) FILTER (WHERE chu AND act) AS react,
         count(*) FILTER (WHERE tri) AS tri, count(*) FILTER (WHERE tri AND act) AS conv
  FROM u GROUP BY tenant_id)
SELECT r.tenant_id,
  CASE WHEN coalesce(b.n, 0) > 0 THEN 100.0 * b.up / b.n ELSE 0 END AS upgrade_rate,
  CASE WHEN coalesce(b.n, 0) > 0 THEN 100.0 * b.down / b.n ELSE 0 END AS downgrade_rate,
  CASE WHEN r.chu > 0 THEN 100.0 * r.react / r.chu ELSE 0 END AS reactivation_rate,
  CASE WHEN r.tri > 0 THEN 100.0 * r.conv / r.tri ELSE 0 END AS trial_conversion_rate
FROM r LEFT JOIN b USING (tenant_id)
