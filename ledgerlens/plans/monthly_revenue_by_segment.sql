-- Active revenue, paying customers and payments per tenant, month, plan and channel.
SELECT tenant_id, CAST(date_trunc('month', date) AS DATE) AS month_start, plan_type, acquisition_channel,
  CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue,
  CAST(count(DISTINCT user_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS payments
FROM payments
WHERE user_id IS NOT NULL AND date IS NOT NULL AND status = 'active'
GROUP BY ALL
