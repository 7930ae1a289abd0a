-- Monthly MRR bridge: opening, new, reactivated, expansion, contraction, churned, closing.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
um AS (SELECT tenant_id, user_id, CAST(date_trunc('month', date) AS DATE) AS month,
              sum(coalesce(revenue, 0)) AS m
       FROM l WHERE status = 'active' GROUP BY ALL),
b AS (SELECT tenant_id, min(month) AS lo, max(month) AS hi FROM um GROUP BY ALL),
sp AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
fm AS (SELECT tenant_id, user_id, min(month) AS first_month FROM um GROUP BY ALL),
cand AS (
  SELECT DISTINCT sp.tenant_id, sp.month, um.user_id FROM sp JOIN um
  ON um.tenant_id = sp.tenant_id AND (um.month = sp.month OR um.month = CAST(sp.month - INTERVAL 1 MONTH AS DATE))),
pairs AS (
  SELECT cand.tenant_id, cand.month, cand.user_id, c.m AS cm, p.m AS pm, fm.first_month
  FROM cand
  LEFT JOIN um c ON c.tenant_id = cand.tenant_id AND c.user_id = cand.user_id AND c.month = cand.month
  LEFT JOIN um p ON p.tenant_id = cand.tenant_id AND p.user_id = cand.user_id
                AND p.month = CAST(cand.month - INTERVAL 1 MONTH AS DATE)
  JOIN fm ON fm.tenant_id = cand.tenant_id AND fm.user_id = cand.user_id)
SELECT sp.tenant_id, sp.month AS month_start,
  CAST(coalesce(sum(pm), 0) AS DOUBLE) AS opening,
  CAST(coalesce(sum(cm) FILTER (WHERE first_month = sp.month), 0) AS DOUBLE) AS new,
  CAST(coalesce(sum(cm) FILTER (WHERE cm IS NOT NULL AND pm IS NULL AND first_month < sp.month), 0) AS DOUBLE) AS reactivated,
  CAST(coalesce(sum(greatest(cm - pm, 0)) FILTER (WHERE cm IS NOT NULL AND pm IS NOT NULL), 0) AS DOUBLE) AS expansion,
  CAST(coalesce(sum(greatest(pm - cm, 0)) FILTER (WHERE cm IS NOT NULL AND pm IS NOT NULL), 0) AS DOUBLE) AS contraction,
  CAST(coalesce(sum(pm) FILTER (WHERE cm IS NULL), 0) AS DOUBLE) AS churned,
  CAST(coalesce(sum(cm), 0) AS DOUBLE) AS closing
FROM sp LEFT JOIN pairs USING (tenant_id, month)
GROUP BY sp.tenant_id, sp.month
