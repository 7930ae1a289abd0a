-- Inventory turnover, staff efficiency, footfall and support ticket volume per tenant.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
s AS (
  SELECT tenant_id, CAST(coalesce(sum(cogs), 0) AS DOUBLE) AS cogs, CAST(avg(avg_inventory) AS DOUBLE) AS inv,
    CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS rev, CAST(avg(staff_count) AS DOUBLE) AS staff,
    CAST(coalesce(sum(visitors), 0) AS BIGINT) AS footfall,
    CAST(count(support_ticket_text) AS BIGINT) AS tickets
  FROM l GROUP BY tenant_id)
SELECT tenant_id,
  CASE WHEN inv > 0 THEN cogs / inv ELSE 0 END AS inventory_turnover,
  CASE WHEN staff > 0 THEN rev / staff ELSE 0 END AS staff_efficiency,
  footfall, tickets AS support_ticket_volume
FROM s
