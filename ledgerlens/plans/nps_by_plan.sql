-- NPS per tenant and each customer's latest plan.
WITH p AS (SELECT tenant_id, user_id, arg_max(plan_type, row_id) AS plan_type FROM payments
           WHERE plan_type IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
a AS (SELECT s.*, p.plan_type FROM survey_answers s LEFT JOIN p USING (tenant_id, user_id)
      WHERE s.user_id IS NOT NULL AND s.nps_score BETWEEN 0 AND 10)
SELECT tenant_id, plan_type, CAST(count(*) AS BIGINT) AS responses,
  100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps
FROM a GROUP BY ALL
