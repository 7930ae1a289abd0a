-- Customers and current-month active revenue per tenant and churn-risk band.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (SELECT tenant_id, max(date) AS t, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
             CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps FROM l GROUP BY ALL),
lp AS (SELECT l.*, a.t, a.cs, a.ps, coalesce(revenue, 0) AS rev FROM l JOIN a USING (tenant_id)),
words(w) AS (VALUES ('дорого'), ('дороговато'), ('отказ'), ('альтернатив'), ('не подошел'), ('не устроил'),
                    ('проблем'), ('ошибк'), ('сломал'), ('медленн')),
hits AS (SELECT tenant_id, user_id, count(DISTINCT w) AS nw FROM lp JOIN words ON contains(lower(lp.support_ticket_text), words.w) GROUP BY ALL),
u AS (
  SELECT tenant_id, user_id, any_value(t) AS t, max(last_activity_date) AS la,
    coalesce(bool_or(status = 'active' AND date >= cs), false) AS act_cur,
    coalesce(sum(rev) FILTER (WHERE date >= cs), 0) AS rc,
    coalesce(sum(rev) FILTER (WHERE date >= ps AND date < cs), 0) AS rp,
    coalesce(sum(rev) FILTER (WHERE status = 'active' AND date >= cs), 0) AS mrr
  FROM lp GROUP BY ALL HAVING bool_or(status = 'active')),
s AS (
  SELECT u.*, least(100,
    CASE WHEN date_diff('day', la, t) > 30 THEN 40 WHEN date_diff('day', la, t) > 14 THEN 25
         WHEN date_diff('day', la, t) > 7 THEN 10 ELSE 0 END
    + CASE WHEN coalesce(hits.nw, 0) > 2 THEN 30 WHEN coalesce(hits.nw, 0) > 0 THEN 15 ELSE 0 END
    + CASE WHEN NOT act_cur THEN 30 WHEN rp > 0 AND rc < 0.7 * rp THEN 15 ELSE 0 END) AS p
  FROM u LEFT JOIN hits USING (tenant_id, user_id))
SELECT tenant_id, CASE WHEN p >= 70 THEN 'high' WHEN p >= 40 THEN 'medium' ELSE 'low' END AS band,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(mrr) AS DOUBLE) AS mrr_at_risk
FROM s GROUP BY ALL
