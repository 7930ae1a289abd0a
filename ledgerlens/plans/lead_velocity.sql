-- New leads per tenant and month, with growth over the previous month.
WITH f AS (SELECT tenant_id, lead_id, CAST(date_trunc('month', min(ts)) AS DATE) AS m FROM lead_stages
           WHERE ts IS NOT NULL AND lower(trim(stage)) = 'lead' GROUP BY ALL),
c AS (SELECT tenant_id, m, count(*) AS n FROM f GROUP BY ALL),
b AS (SELECT tenant_id, min(m) AS lo, max(m) AS hi FROM c GROUP BY ALL),
sp AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
x AS (SELECT sp.tenant_id, sp.m AS month_start, CAST(coalesce(c.n, 0) AS BIGINT) AS new_leads FROM sp LEFT JOIN c USING (tenant_id, m))
SELECT *, CASE WHEN lag(new_leads) OVER w > 0 THEN 100.0 * (new_leads - lag(new_leads) OVER w) / lag(new_leads) OVER w END AS growth_pct
FROM x WINDOW w AS (PARTITION BY tenant_id ORDER BY month_start)
