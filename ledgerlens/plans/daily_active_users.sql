-- Distinct users per tenant and day, over the trailing 7 and 30 days, and stickiness.
WITH ud AS (SELECT DISTINCT tenant_id, user_id, CAST(ts AS DATE) AS day FROM app_events WHERE user_id IS NOT NULL),
b AS (SELECT tenant_id, min(day) AS lo, max(day) AS hi FROM ud GROUP BY ALL),
sp AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (
  SELECT sp.tenant_id, sp.day,
    CAST(count(DISTINCT ud.user_id) FILTER (WHERE ud.day = sp.day) AS BIGINT) AS dau,
    CAST(count(DISTINCT ud.user_id) FILTER (WHERE ud.day > sp.day - 7) AS BIGINT) AS wau,
    CAST(count(DISTINCT ud.user_id) AS BIGINT) AS mau
  FROM sp LEFT JOIN ud ON ud.tenant_id = sp.tenant_id AND ud.day <= sp.day AND ud.day > sp.day - 30
  GROUP BY ALL)
SELECT *, CASE WHEN mau > 0 THEN 100.0 * dau / mau ELSE 0 END AS stickiness FROM c
