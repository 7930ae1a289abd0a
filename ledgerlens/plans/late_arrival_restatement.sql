-- First-reported versus final MRR per tenant and month, by upload arrival time.
WITH l AS (SELECT p.*, u.uploaded_at, CAST(date_trunc('month', p.date) AS DATE) AS m, coalesce(p.revenue, 0) AS rev
           FROM payments p JOIN uploads u USING (upload_id)
           WHERE p.user_id IS NOT NULL AND p.date IS NOT NULL AND p.status = 'active')
SELECT tenant_id, m AS month_start,
  CAST(coalesce(sum(rev) FILTER (WHERE uploaded_at < CAST(m + INTERVAL 2 MONTH AS TIMESTAMPTZ)), 0) AS DOUBLE) AS first_reported_mrr,
  CAST(sum(rev) AS DOUBLE) AS final_mrr,
  CAST(sum(rev) - coalesce(sum(rev) FILTER (WHERE uploaded_at < CAST(m + INTERVAL 2 MONTH AS TIMESTAMPTZ)), 0) AS DOUBLE) AS restated_amount,
  CAST(count(*) FILTER (WHERE uploaded_at >= CAST(m + INTERVAL 2 MONTH AS TIMESTAMPTZ)) AS BIGINT) AS late_rows
FROM l GROUP BY ALL
