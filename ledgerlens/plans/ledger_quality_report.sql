-- Per upload: rows, missing required values, unknown statuses, refunds and re-sent rows.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id, date, revenue, status, last_activity_date,
      support_ticket_text, visitors, returns, carts_started, carts_completed, is_fraud, interest_income,
      interest_expense, payment_status, cogs, avg_inventory, staff_count, plan_type, acquisition_channel,
      region, category, product_name ORDER BY row_id) AS rn
  FROM payments),
c AS (SELECT upload_id, count(*) AS n_rows, count(*) FILTER (WHERE user_id IS NULL) AS n_missing_user,
        count(*) FILTER (WHERE date IS NULL) AS n_missing_date, count(*) FILTER (WHERE revenue IS NULL) AS n_missing_revenue,
        count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'churned', 'trial')) AS n_bad_status,
        count(*) FILTER (WHERE revenue < 0) AS n_negative_revenue, count(*) FILTER (WHERE rn > 1) AS n_resent
      FROM r GROUP BY upload_id)
SELECT u.upload_id, u.tenant_id, u.uploaded_at,
  CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_missing_user, 0) AS BIGINT) AS n_missing_user,
  CAST(coalesce(n_missing_date, 0) AS BIGINT) AS n_missing_date, CAST(coalesce(n_missing_revenue, 0) AS BIGINT) AS n_missing_revenue,
  CAST(coalesce(n_bad_status, 0) AS BIGINT) AS n_bad_status, CAST(coalesce(n_negative_revenue, 0) AS BIGINT) AS n_negative_revenue,
  CAST(coalesce(n_resent, 0) AS BIGINT) AS n_resent
FROM uploads u LEFT JOIN c USING (upload_id)
