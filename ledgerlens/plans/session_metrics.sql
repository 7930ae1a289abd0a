-- Sessions per user, mean session minutes and bounce rate per tenant.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY tenant_id, user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY tenant_id, user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
x AS (SELECT tenant_id, user_id, count(*) AS n, (epoch(max(ts)) - epoch(min(ts))) / 60.0 AS dur FROM s GROUP BY tenant_id, user_id, sid)
SELECT tenant_id, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  count(*) / count(DISTINCT user_id) AS sessions_per_user, avg(dur) AS average_session_duration,
  100.0 * count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM x GROUP BY tenant_id
