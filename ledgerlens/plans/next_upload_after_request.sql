-- Next upload after each metric request (same tenant; by uploaded_at, then upload_id).
SELECT r.request_id, r.tenant_id,
  (SELECT u.upload_id FROM uploads u WHERE u.tenant_id = r.tenant_id AND u.uploaded_at > r.created_at
   ORDER BY u.uploaded_at, u.upload_id LIMIT 1) AS upload_id
FROM metric_requests r
