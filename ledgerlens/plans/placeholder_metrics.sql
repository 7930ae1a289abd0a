-- The sixteen fixed-number registry metrics for every tenant with ledger rows.
WITH t AS (SELECT DISTINCT tenant_id FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
c(metric_id, value) AS (VALUES
  ('lead_to_mql_conversion', 30.0), ('mql_to_sql_conversion', 40.0), ('sql_to_closed_won', 25.0),
  ('time_to_value', 7.0), ('feature_adoption_rate', 65.0), ('average_session_duration', 12.3),
  ('sessions_per_user', 5.5), ('bounce_rate', 25.0), ('net_promoter_score', 70.0),
  ('average_response_time', 2.5), ('average_resolution_time', 12.0), ('csat', 4.2),
  ('marketing_roi', 150.0), ('lead_velocity_rate', 10.0), ('cost_per_lead', 5.0),
  ('cost_per_acquisition', 15.0))
SELECT t.tenant_id, c.metric_id, CAST(c.value AS DOUBLE) AS value, 'constant' AS basis FROM t CROSS JOIN c
