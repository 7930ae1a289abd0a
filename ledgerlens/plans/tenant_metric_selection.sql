-- Registry metrics each tenant's dashboard shows, from its vertical and selection.
WITH reg(metric_id) AS (VALUES ('revenue'), ('mrr'), ('arr'), ('nrr'), ('grr'), ('ltv'), ('cac'), ('ltv_cac_ratio'),
  ('payback_period'), ('expansion_revenue'), ('downgrade_revenue'), ('churned_revenue'), ('average_revenue_per_user'),
  ('average_revenue_per_paying_user'), ('monthly_growth_rate'), ('customer_churn_rate'), ('revenue_churn_rate'),
  ('net_churn_rate'), ('retention_rate'), ('downgrade_rate'), ('upgrade_rate'), ('reactivation_rate'), ('active_users'),
  ('churned_users'), ('trial_users'), ('new_users'), ('daily_active_users'), ('weekly_active_users'),
  ('monthly_active_users'), ('stickiness_ratio'), ('trial_conversion_rate'), ('lead_to_mql_conversion'),
  ('mql_to_sql_conversion'), ('sql_to_closed_won'), ('time_to_value'), ('feature_adoption_rate'),
  ('average_session_duration'), ('sessions_per_user'), ('bounce_rate'), ('average_order_value'), ('conversion_rate'),
  ('cart_abandonment_rate'), ('return_rate'), ('customer_lifetime_value'), ('repurchase_rate'), ('transaction_volume'),
  ('average_transaction_value'), ('fraud_rate'), ('net_interest_margin'), ('transaction_success_rate'),
  ('average_subscription_length'), ('payment_failure_rate'), ('dunning_success_rate'), ('inventory_turnover'),
  ('staff_efficiency'), ('footfall'), ('average_check'), ('loyalty_rate'), ('net_promoter_score'),
  ('support_ticket_volume'), ('average_response_time'), ('average_resolution_time'), ('csat'), ('marketing_roi'),
  ('lead_velocity_rate'), ('cost_per_lead'), ('cost_per_acquisition')),
a AS (SELECT * FROM accounts WHERE vertical IN ('saas', 'ecommerce', 'fintech', 'subscription', 'retail', 'custom'))
SELECT a.tenant_id, reg.metric_id FROM a, reg WHERE len(a.selected_metrics) = 0
UNION
SELECT a.tenant_id, reg.metric_id FROM a, reg WHERE list_contains(a.selected_metrics, reg.metric_id)
