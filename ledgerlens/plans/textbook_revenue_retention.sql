-- Textbook monthly NRR, GRR and logo churn from each customer's active revenue.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
um AS (SELECT tenant_id, user_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(coalesce(revenue, 0)) AS m
       FROM l WHERE status = 'active' GROUP BY ALL),
b AS (SELECT tenant_id, min(month) AS lo, max(month) AS hi FROM um GROUP BY ALL),
sp AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
prevs AS (SELECT sp.tenant_id, sp.month, p.user_id, p.m AS pm, c.m AS cm
          FROM sp JOIN um p ON p.tenant_id = sp.tenant_id AND p.month = CAST(sp.month - INTERVAL 1 MONTH AS DATE)
          LEFT JOIN um c ON c.tenant_id = sp.tenant_id AND c.user_id = p.user_id AND c.month = sp.month),
x AS (SELECT tenant_id, month, CAST(sum(pm) AS DOUBLE) AS opening,
        CAST(sum(greatest(cm - pm, 0)) FILTER (WHERE cm IS NOT NULL) AS DOUBLE) AS expansion,
        CAST(sum(greatest(pm - cm, 0)) FILTER (WHERE cm IS NOT NULL) AS DOUBLE) AS contraction,
        CAST(sum(pm) FILTER (WHERE cm IS NULL) AS DOUBLE) AS churned,
        count(*) AS opening_customers, count(*) FILTER (WHERE cm IS NULL) AS churned_customers
      FROM prevs GROUP BY ALL)
SELECT tenant_id, month AS month_start, coalesce(opening, 0) AS opening,
  100.0 * (opening + coalesce(expansion, 0) - coalesce(contraction, 0) - coalesce(churned, 0)) / nullif(opening, 0) AS net_revenue_retention,
  100.0 * (opening - coalesce(contraction, 0) - coalesce(churned, 0)) / nullif(opening, 0) AS gross_revenue_retention,
  CAST(coalesce(opening_customers, 0) AS BIGINT) AS opening_customers,
  CAST(coalesce(churned_customers, 0) AS BIGINT) AS churned_customers,
  coalesce(100.0 * churned_customers / opening_customers, 0) AS logo_churn_rate
FROM sp JOIN b USING (tenant_id) LEFT JOIN x USING (tenant_id, month) WHERE month > lo
