-- Leads reaching each funnel stage in order, and the pass rate from the stage before.
WITH s AS (SELECT tenant_id, lead_id, lower(trim(stage)) AS stage, ts FROM lead_stages WHERE ts IS NOT NULL),
t1 AS (SELECT tenant_id, lead_id, min(ts) AS t1 FROM s WHERE stage = 'lead' GROUP BY ALL),
t2 AS (SELECT t1.*, (SELECT min(ts) FROM s WHERE s.tenant_id = t1.tenant_id AND s.lead_id = t1.lead_id AND s.stage = 'mql' AND s.ts >= t1.t1) AS t2 FROM t1),
t3 AS (SELECT t2.*, (SELECT min(ts) FROM s WHERE s.tenant_id = t2.tenant_id AND s.lead_id = t2.lead_id AND s.stage = 'sql' AND s.ts >= t2.t2) AS t3 FROM t2),
t4 AS (SELECT t3.*, (SELECT min(ts) FROM s WHERE s.tenant_id = t3.tenant_id AND s.lead_id = t3.lead_id AND s.stage = 'closed_won' AND s.ts >= t3.t3) AS t4 FROM t3),
tn AS (SELECT DISTINCT tenant_id FROM s),
c AS (SELECT tn.tenant_id, count(t4.t1) AS n1, count(t4.t2) AS n2, count(t4.t3) AS n3, count(t4.t4) AS n4
      FROM tn LEFT JOIN t4 USING (tenant_id) GROUP BY ALL)
SELECT tenant_id, 'lead' AS stage, 1 AS stage_order, CAST(n1 AS BIGINT) AS reached, 100.0 AS pct_of_previous FROM c
UNION ALL SELECT tenant_id, 'mql', 2, n2, CASE WHEN n1 > 0 THEN 100.0 * n2 / n1 ELSE 0 END FROM c
UNION ALL SELECT tenant_id, 'sql', 3, n3, CASE WHEN n2 > 0 THEN 100.0 * n3 / n2 ELSE 0 END FROM c
UNION ALL SELECT tenant_id, 'closed_won', 4, n4, CASE WHEN n3 > 0 THEN 100.0 * n4 / n3 ELSE 0 END FROM c
