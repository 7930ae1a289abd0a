-- Rule-based churn probability and risk factors of every customer with an active row.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (SELECT tenant_id, max(date) AS t, CAST(date_trunc('month', max(date)) AS DATE) AS cs,
             CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS ps FROM l GROUP BY ALL),
lp AS (SELECT l.*, a.t, a.cs, a.ps, coalesce(revenue, 0) AS rev FROM l JOIN a USING (tenant_id)),
words(w) AS (VALUES ('дорого'), ('дороговато'), ('отказ'), ('альтернатив'), ('не подошел'), ('не устроил'),
                    ('проблем'), ('ошибк'), ('сломал'), ('медленн')),
hits AS (SELECT tenant_id, user_id, count(DISTINCT w) AS nw FROM lp JOIN words ON contains(lower(lp.support_ticket_text), words.w) GROUP BY ALL),
u AS (
  SELECT tenant_id, user_id, any_value(t) AS t, max(last_activity_date) AS la, max(date) AS last_date,
    coalesce(bool_or(status = 'active' AND date >= cs), false) AS act_cur,
    coalesce(sum(rev) FILTER (WHERE date >= cs), 0) AS rc,
    coalesce(sum(rev) FILTER (WHERE date >= ps AND date < cs), 0) AS rp
  FROM lp GROUP BY ALL HAVING bool_or(status = 'active')),
lr AS (SELECT u.tenant_id, u.user_id, CAST(sum(lp.rev) AS DOUBLE) AS last_revenue
       FROM u JOIN lp ON lp.tenant_id = u.tenant_id AND lp.user_id = u.user_id AND lp.date = u.last_date GROUP BY ALL),
s AS (
  SELECT u.*, coalesce(hits.nw, 0) AS nw, date_diff('day', la, t) AS d,
    CASE WHEN date_diff('day', la, t) > 30 THEN 40 WHEN date_diff('day', la, t) > 14 THEN 25
         WHEN date_diff('day', la, t) > 7 THEN 10 ELSE 0 END AS t1,
    CASE WHEN coalesce(hits.nw, 0) > 2 THEN 30 WHEN coalesce(hits.nw, 0) > 0 THEN 15 ELSE 0 END AS t2,
    NOT act_cur AS no_pay, act_cur AND rp > 0 AND rc < 0.7 * rp AS dropped
  FROM u LEFT JOIN hits USING (tenant_id, user_id))
SELECT s.tenant_id, s.user_id,
  CAST(least(100, t1 + t2 + CASE WHEN no_pay THEN 30 WHEN dropped THEN 15 ELSE 0 END) AS INTEGER) AS churn_probability,
  CASE WHEN t1 > 0 OR t2 > 0 OR no_pay OR dropped THEN
    list_filter([CASE WHEN t1 > 0 THEN 'inactive' END, CASE WHEN t2 > 0 THEN 'negative_ticket' END,
                 CASE WHEN no_pay THEN 'no_payment' END, CASE WHEN dropped THEN 'revenue_drop' END], lambda x: x IS NOT NULL)
  ELSE ['low_risk'] END AS risk_factors,
  CAST(d AS INTEGER) AS days_inactive, CAST(nw AS INTEGER) AS negative_words, lr.last_revenue
FROM s JOIN lr USING (tenant_id, user_id)
