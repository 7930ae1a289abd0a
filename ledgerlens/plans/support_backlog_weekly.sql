-- Tickets opened, resolved and open at week end, per tenant and Monday week.
WITH b AS (SELECT tenant_id, CAST(date_trunc('week', min(opened_at)) AS DATE) AS lo,
                  CAST(date_trunc('week', greatest(max(opened_at), coalesce(max(resolved_at), max(opened_at)))) AS DATE) AS hi
           FROM support_tickets GROUP BY ALL),
sp AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM b)
SELECT sp.tenant_id, sp.week_start,
  (SELECT CAST(count(*) AS BIGINT) FROM support_tickets t WHERE t.tenant_id = sp.tenant_id
     AND t.opened_at >= sp.week_start AND t.opened_at < sp.week_start + INTERVAL 7 DAY) AS opened,
  (SELECT CAST(count(*) AS BIGINT) FROM support_tickets t WHERE t.tenant_id = sp.tenant_id
     AND t.resolved_at >= sp.week_start AND t.resolved_at < sp.week_start + INTERVAL 7 DAY) AS resolved,
  (SELECT CAST(count(*) AS BIGINT) FROM support_tickets t WHERE t.tenant_id = sp.tenant_id
     AND t.opened_at < sp.week_start + INTERVAL 7 DAY
     AND (t.resolved_at IS NULL OR t.resolved_at >= sp.week_start + INTERVAL 7 DAY)) AS backlog
FROM sp
