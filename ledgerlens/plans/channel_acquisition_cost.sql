-- Ad spend, new paying customers and spend per new payer by tenant, channel and month.
WITH s AS (SELECT tenant_id, channel, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(sum(amount) AS DOUBLE) AS spend
           FROM ad_spend WHERE amount IS NOT NULL GROUP BY ALL),
f AS (SELECT tenant_id, user_id, acquisition_channel AS channel, CAST(date_trunc('month', date) AS DATE) AS month_start
      FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id ORDER BY date, row_id) AS rn FROM payments
            WHERE user_id IS NOT NULL AND date IS NOT NULL AND status = 'active' AND revenue > 0) WHERE rn = 1),
p AS (SELECT tenant_id, channel, month_start, count(*) AS n FROM f GROUP BY ALL),
j AS (SELECT coalesce(s.tenant_id, p.tenant_id) AS tenant_id, coalesce(s.channel, p.channel) AS channel,
             coalesce(s.month_start, p.month_start) AS month_start, coalesce(s.spend, 0) AS spend,
             CAST(coalesce(p.n, 0) AS BIGINT) AS new_payers
      FROM s FULL JOIN p ON s.tenant_id = p.tenant_id AND s.channel IS NOT DISTINCT FROM p.channel AND s.month_start = p.month_start)
SELECT *, CASE WHEN new_payers > 0 THEN spend / new_payers END AS cac FROM j
