-- Churn scores of every past month end, by risk band, against the customers who churned in the next month.
WITH l AS (
  SELECT *, coalesce(revenue, 0) AS rev, CAST(date_trunc('month', date) AS DATE) AS month
  FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
ends AS (SELECT tenant_id, max(month) AS last_month FROM l GROUP BY ALL),
paid AS (
  SELECT DISTINCT tenant_id, user_id, month AS m, CAST(month + INTERVAL 1 MONTH AS DATE) AS after_m
  FROM l JOIN ends USING (tenant_id) WHERE status = 'active' AND month < last_month),
words(w) AS (VALUES ('дорого'), ('дороговато'), ('отказ'), ('альтернатив'), ('не подошел'), ('не устроил'),
                    ('проблем'), ('ошибк'), ('сломал'), ('медленн')),
tickets AS (SELECT DISTINCT tenant_id, user_id, month, w FROM l JOIN words ON contains(lower(support_ticket_text), w)),
hits AS (
  SELECT p.tenant_id, p.user_id, m, count(DISTINCT w) AS nw FROM paid p
  JOIN tickets t ON t.tenant_id = p.tenant_id AND t.user_id = p.user_id AND t.month <= p.m GROUP BY ALL),
past AS (
  SELECT p.tenant_id, p.user_id, m, date_diff('day', max(last_activity_date), CAST(after_m - INTERVAL 1 DAY AS DATE)) AS d,
    coalesce(sum(rev) FILTER (WHERE month = m), 0) AS rc,
    coalesce(sum(rev) FILTER (WHERE month = m - INTERVAL 1 MONTH), 0) AS rp
  FROM paid p JOIN l ON l.tenant_id = p.tenant_id AND l.user_id = p.user_id AND l.date < p.after_m
  GROUP BY p.tenant_id, p.user_id, m, after_m),
gone AS (SELECT DISTINCT tenant_id, user_id, CAST(month - INTERVAL 1 MONTH AS DATE) AS m FROM l WHERE status = 'churned'),
scored AS (
  SELECT past.*, gone.user_id IS NOT NULL AS churned,
    CASE WHEN d > 30 THEN 40 WHEN d > 14 THEN 25 WHEN d > 7 THEN 10 ELSE 0 END
    + CASE WHEN coalesce(nw, 0) > 2 THEN 30 WHEN coalesce(nw, 0) > 0 THEN 15 ELSE 0 END
    + CASE WHEN rp > 0 AND rc < 0.7 * rp THEN 15 ELSE 0 END AS score
  FROM past LEFT JOIN hits USING (tenant_id, user_id, m) LEFT JOIN gone USING (tenant_id, user_id, m))
SELECT tenant_id, m AS month_start, CASE WHEN score >= 70 THEN 'high' WHEN score >= 40 THEN 'medium' ELSE 'low' END AS band,
  count(*) AS customers, CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  100.0 * count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM scored GROUP BY ALL
