-- Mean hours to first response and to resolution per tenant.
SELECT tenant_id,
  CAST(count(*) FILTER (WHERE first_response_at >= opened_at) AS BIGINT) AS responded_tickets,
  avg((epoch(first_response_at) - epoch(opened_at)) / 3600.0) FILTER (WHERE first_response_at >= opened_at) AS average_response_time,
  CAST(count(*) FILTER (WHERE resolved_at >= opened_at) AS BIGINT) AS resolved_tickets,
  avg((epoch(resolved_at) - epoch(opened_at)) / 3600.0) FILTER (WHERE resolved_at >= opened_at) AS average_resolution_time
FROM support_tickets GROUP BY tenant_id
