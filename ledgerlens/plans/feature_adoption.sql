-- Percent of each tenant's users who used each feature.
WITH e AS (SELECT * FROM app_events WHERE user_id IS NOT NULL),
b AS (SELECT tenant_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM e GROUP BY ALL),
f AS (SELECT tenant_id, feature, CAST(count(DISTINCT user_id) AS BIGINT) AS adopters FROM e
      WHERE lower(event_type) = 'feature_use' AND feature IS NOT NULL GROUP BY ALL)
SELECT f.tenant_id, f.feature, f.adopters, b.users, 100.0 * f.adopters / b.users AS adoption_rate
FROM f JOIN b USING (tenant_id)
