-- Fraud rate, net interest margin, success, payment failure and dunning proxy per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
s AS (
  SELECT tenant_id, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS fraud,
    CAST(coalesce(sum(interest_income), 0) AS DOUBLE) AS ii,
    CAST(coalesce(sum(interest_expense), 0) AS DOUBLE) AS ie,
    count(*) FILTER (WHERE payment_status = 'failed') AS failed
  FROM l GROUP BY tenant_id)
SELECT tenant_id, 100.0 * fraud / n AS fraud_rate,
  CASE WHEN ii > 0 THEN 100 * (ii - ie) / ii ELSE 0 END AS net_interest_margin,
  100 - 100.0 * fraud / n AS transaction_success_rate,
  100.0 * failed / n AS payment_failure_rate,
  100 - 100.0 * failed / n AS dunning_success_rate
FROM s
