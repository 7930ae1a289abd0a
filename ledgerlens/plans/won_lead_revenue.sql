-- Customers of won leads, what they paid since the win, and ad spend by tenant and channel.
WITH w AS (SELECT tenant_id, user_id, channel, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS won_on
           FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id ORDER BY ts, channel NULLS LAST) AS rn
                 FROM lead_stages WHERE ts IS NOT NULL AND user_id IS NOT NULL AND lower(trim(stage)) = 'closed_won') WHERE rn = 1),
c AS (SELECT w.tenant_id, w.user_id, w.channel, coalesce(sum(p.revenue), 0) AS revenue, coalesce(max(p.revenue), 0) > 0 AS paying
      FROM w LEFT JOIN payments p ON p.tenant_id = w.tenant_id AND p.user_id = w.user_id AND p.status = 'active' AND p.date >= w.won_on
      GROUP BY ALL),
a AS (SELECT tenant_id, channel, 1 AS won, CAST(paying AS INT) AS paying, revenue, 0 AS spend FROM c
      UNION ALL SELECT tenant_id, channel, 0, 0, 0, coalesce(amount, 0) FROM ad_spend),
t AS (SELECT tenant_id, channel, CAST(sum(won) AS BIGINT) AS won_customers, CAST(sum(paying) AS BIGINT) AS paying_customers,
             CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(spend) AS DOUBLE) AS spend FROM a GROUP BY ALL)
SELECT *, CASE WHEN spend > 0 THEN 100 * (revenue - spend) / spend END AS roi FROM t
