-- Each tenant's newest upload: greatest uploaded_at, then greatest upload_id.
SELECT tenant_id, upload_id, filename, file_format, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY uploaded_at DESC, upload_id DESC) AS rn FROM uploads)
WHERE rn = 1
