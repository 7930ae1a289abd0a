-- Distinct customers per first-month cohort and calendar-month offset, with retention percent.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
u AS (SELECT tenant_id, user_id, CAST(date_trunc('month', min(date)) AS DATE) AS cohort_month FROM l GROUP BY ALL),
c AS (
  SELECT l.tenant_id, u.cohort_month,
    CAST((year(l.date) * 12 + month(l.date)) - (year(u.cohort_month) * 12 + month(u.cohort_month)) AS INTEGER) AS month_offset,
    CAST(count(DISTINCT l.user_id) AS BIGINT) AS users
  FROM l JOIN u USING (tenant_id, user_id) GROUP BY ALL)
SELECT c.tenant_id, c.cohort_month, c.month_offset, c.users,
  round_even(100.0 * c.users / z.users, 1) AS retention_pct
FROM c JOIN c z ON z.tenant_id = c.tenant_id AND z.cohort_month = c.cohort_month AND z.month_offset = 0
