-- Top ten customers per tenant by all-time active revenue, with share and cumulative share.
WITH u AS (SELECT tenant_id, user_id, sum(coalesce(revenue, 0)) AS revenue FROM payments
           WHERE user_id IS NOT NULL AND date IS NOT NULL AND status = 'active' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY revenue DESC, user_id) AS rank,
             sum(revenue) OVER (PARTITION BY tenant_id) AS total FROM u),
k AS (SELECT tenant_id, CAST(rank AS INTEGER) AS rank, user_id, CAST(revenue AS DOUBLE) AS revenue,
             CASE WHEN total <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
      FROM r WHERE rank <= 10)
SELECT *, sum(share_pct) OVER (PARTITION BY tenant_id ORDER BY rank) AS cumulative_share_pct FROM k
