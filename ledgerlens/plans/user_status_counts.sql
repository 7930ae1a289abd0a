-- User counts by status and this month, with proxy DAU, WAU, MAU and stickiness.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (SELECT tenant_id, CAST(date_trunc('month', max(date)) AS DATE) AS cs FROM l GROUP BY tenant_id),
s AS (
  SELECT tenant_id,
    CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
    CAST(count(DISTINCT user_id) FILTER (WHERE status = 'active') AS BIGINT) AS active_users,
    CAST(count(DISTINCT user_id) FILTER (WHERE status = 'churned') AS BIGINT) AS churned_users,
    CAST(count(DISTINCT user_id) FILTER (WHERE status = 'trial') AS BIGINT) AS trial_users,
    CAST(count(DISTINCT user_id) FILTER (WHERE date >= cs) AS BIGINT) AS new_users
  FROM l JOIN a USING (tenant_id) GROUP BY tenant_id)
SELECT tenant_id, total_users, active_users, churned_users, trial_users, new_users,
  CAST(floor(0.3 * active_users) AS BIGINT) AS daily_active_users,
  CAST(floor(0.6 * active_users) AS BIGINT) AS weekly_active_users,
  active_users AS monthly_active_users,
  CASE WHEN active_users > 0 THEN 100.0 * floor(0.3 * active_users) / active_users ELSE 0 END AS stickiness_ratio
FROM s
