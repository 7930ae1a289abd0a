-- Final tenant-by-month MRR after applying every upload in arrival order.
WITH l AS (SELECT p.*, u.uploaded_at, CAST(date_trunc('month', p.date) AS DATE) AS month_start
           FROM payments p JOIN uploads u USING (upload_id)
           WHERE p.user_id IS NOT NULL AND p.date IS NOT NULL AND p.status = 'active')
SELECT tenant_id, month_start, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS mrr,
  CAST(count(DISTINCT user_id) AS BIGINT) AS customers,
  arg_max(upload_id, (uploaded_at, upload_id)) AS last_upload_id
FROM l GROUP BY ALL
