-- Trial customers who later paid, and mean days from first trial to first payment.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
t AS (SELECT tenant_id, user_id, min(date) AS t FROM l WHERE status = 'trial' GROUP BY ALL),
p AS (SELECT t.tenant_id, t.user_id, t.t, min(l.date) AS p FROM t LEFT JOIN l
      ON l.tenant_id = t.tenant_id AND l.user_id = t.user_id AND l.status = 'active' AND l.revenue > 0 AND l.date >= t.t
      GROUP BY ALL)
SELECT tenant_id, CAST(count(*) AS BIGINT) AS trial_users, CAST(count(p) AS BIGINT) AS converted_users,
  100.0 * count(p) / count(*) AS conversion_pct, avg(date_diff('day', t, p)) AS mean_days_to_paid
FROM p GROUP BY ALL
