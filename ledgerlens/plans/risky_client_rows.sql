-- Active ledger rows scoring 40 or more for inactivity, ticket words and a missing current payment.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (SELECT tenant_id, max(date) AS t, CAST(date_trunc('month', max(date)) AS DATE) AS cs FROM l GROUP BY ALL),
lp AS (SELECT l.*, a.t, a.cs FROM l JOIN a USING (tenant_id)),
paid AS (SELECT DISTINCT tenant_id, user_id FROM lp WHERE status = 'active' AND date >= cs),
s AS (
  SELECT lp.tenant_id, lp.row_id, lp.user_id, lp.revenue, lp.last_activity_date,
    coalesce(date_diff('day', lp.last_activity_date, lp.t) >= 7, false) AS inactive,
    coalesce(EXISTS (SELECT 1 FROM (VALUES ('дорого'), ('дороговато'), ('отказ'), ('альтернатив'),
                     ('не подошел'), ('не устроил')) w(w) WHERE contains(lower(lp.support_ticket_text), w.w)), false) AS ticket,
    paid.user_id IS NULL AS no_payment,
    CAST(date_diff('day', lp.last_activity_date, lp.t) AS INTEGER) AS days_inactive
  FROM lp LEFT JOIN paid USING (tenant_id, user_id)
  WHERE lp.status = 'active')
SELECT tenant_id, row_id, user_id,
  CAST((CASE WHEN inactive THEN 40 ELSE 0 END) + (CASE WHEN ticket THEN 30 ELSE 0 END)
       + (CASE WHEN no_payment THEN 30 ELSE 0 END) AS INTEGER) AS risk_score,
  list_filter([CASE WHEN inactive THEN 'inactive' END, CASE WHEN ticket THEN 'negative_ticket' END,
               CASE WHEN no_payment THEN 'no_payment' END], lambda x: x IS NOT NULL) AS reasons,
  days_inactive, revenue, last_activity_date
FROM s
WHERE (CASE WHEN inactive THEN 40 ELSE 0 END) + (CASE WHEN ticket THEN 30 ELSE 0 END)
      + (CASE WHEN no_payment THEN 30 ELSE 0 END) >= 40
