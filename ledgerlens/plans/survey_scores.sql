-- NPS and CSAT per tenant from valid survey answers.
SELECT tenant_id,
  CAST(count(*) FILTER (WHERE nps_score BETWEEN 0 AND 10) AS BIGINT) AS nps_responses,
  CASE WHEN count(*) FILTER (WHERE nps_score BETWEEN 0 AND 10) > 0 THEN
    100.0 * (count(*) FILTER (WHERE nps_score BETWEEN 9 AND 10) - count(*) FILTER (WHERE nps_score BETWEEN 0 AND 6))
    / count(*) FILTER (WHERE nps_score BETWEEN 0 AND 10) END AS nps,
  CAST(count(*) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS BIGINT) AS csat_responses,
  avg(csat_score) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS csat
FROM survey_answers GROUP BY tenant_id
