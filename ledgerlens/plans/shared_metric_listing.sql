-- Other tenants' public specs for every viewer, flagged where the viewer has a spec of that name.
WITH s AS (SELECT tenant_id AS owner, unnest(custom_metrics, recursive := true) FROM accounts),
pub AS (SELECT owner, id, name, aggregation FROM s WHERE is_public),
mine AS (SELECT DISTINCT owner AS viewer, name FROM s WHERE name IS NOT NULL)
SELECT v.tenant_id AS viewer_tenant_id, pub.owner AS owner_tenant_id, pub.id AS spec_id, pub.name, pub.aggregation,
  EXISTS (SELECT 1 FROM mine WHERE mine.viewer = v.tenant_id AND mine.name = pub.name) AS installed
FROM accounts v JOIN pub ON pub.owner <> v.tenant_id
