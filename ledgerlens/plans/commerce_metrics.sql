-- Average order value, conversion, cart abandonment, returns and loyalty per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
u AS (SELECT tenant_id, user_id, count(*) AS n FROM l GROUP BY ALL),
lo AS (SELECT tenant_id, 100.0 * count(*) FILTER (WHERE n >= 2) / count(*) AS loyalty_rate FROM u GROUP BY ALL),
s AS (
  SELECT tenant_id, count(*) AS n,
    count(*) FILTER (WHERE revenue > 0) AS pos_rows,
    CAST(sum(revenue) FILTER (WHERE revenue > 0) AS DOUBLE) AS pos_rev,
    coalesce(sum(visitors), 0) AS visitors, coalesce(sum(returns), 0) AS returns,
    coalesce(sum(carts_started), 0) AS cs, coalesce(sum(carts_completed), 0) AS cc
  FROM l GROUP BY tenant_id)
SELECT s.tenant_id,
  CASE WHEN pos_rows > 0 THEN pos_rev / pos_rows ELSE 0 END AS average_order_value,
  CASE WHEN visitors > 0 THEN 100.0 * pos_rows / visitors ELSE 0 END AS conversion_rate,
  CASE WHEN cs > 0 THEN 100.0 * (cs - cc) / cs ELSE 0 END AS cart_abandonment_rate,
  100.0 * returns / n AS return_rate,
  lo.loyalty_rate
FROM s JOIN lo USING (tenant_id)
