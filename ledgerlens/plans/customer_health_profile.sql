-- One profile row per ledger customer across payments, tickets, surveys and product events.
WITH c AS (SELECT tenant_id, user_id, max(date) FILTER (WHERE status = 'active') AS last_payment_date,
                  CAST(coalesce(sum(revenue) FILTER (WHERE status = 'active'), 0) AS DOUBLE) AS active_revenue
           FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
t AS (SELECT tenant_id, user_id, count(*) AS tickets, count(*) FILTER (WHERE resolved_at IS NULL) AS open_tickets
      FROM support_tickets GROUP BY ALL),
s AS (SELECT tenant_id, user_id, arg_max(nps_score, (answered_at, response_id)) AS latest_nps
      FROM survey_answers WHERE nps_score BETWEEN 0 AND 10 GROUP BY ALL),
e AS (SELECT tenant_id, user_id, count(DISTINCT event_id) AS events, max(ts) AS last_event_at
      FROM app_events WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT c.tenant_id, c.user_id, c.last_payment_date, c.active_revenue,
  CAST(coalesce(t.tickets, 0) AS BIGINT) AS tickets, CAST(coalesce(t.open_tickets, 0) AS BIGINT) AS open_tickets,
  CAST(s.latest_nps AS INTEGER) AS latest_nps, CAST(coalesce(e.events, 0) AS BIGINT) AS events, e.last_event_at
FROM c LEFT JOIN t USING (tenant_id, user_id) LEFT JOIN s USING (tenant_id, user_id) LEFT JOIN e USING (tenant_id, user_id)
