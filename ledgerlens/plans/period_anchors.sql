-- Reporting clock per tenant and the row counts of its current and previous month.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
a AS (
  SELECT tenant_id, max(date) AS as_of_date,
         CAST(date_trunc('month', max(date)) AS DATE) AS current_month_start,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS previous_month_start
  FROM l GROUP BY tenant_id)
SELECT a.tenant_id, a.as_of_date, a.current_month_start, a.previous_month_start,
       CAST(count(*) FILTER (WHERE l.date >= a.current_month_start) AS BIGINT) AS current_rows,
       CAST(count(*) FILTER (WHERE l.date >= a.previous_month_start AND l.date < a.current_month_start) AS BIGINT) AS previous_rows
FROM a JOIN l USING (tenant_id)
GROUP BY ALL
