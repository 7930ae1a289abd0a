-- Failed payments recovered by a successful payment of the same customer within 30 days.
WITH l AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL),
f AS (SELECT f.tenant_id, f.row_id,
        EXISTS (SELECT 1 FROM l s WHERE s.tenant_id = f.tenant_id AND s.user_id = f.user_id
                AND s.payment_status = 'success' AND s.date >= f.date AND s.date <= f.date + 30) AS rec
      FROM l f WHERE f.payment_status = 'failed')
SELECT tenant_id, CAST(count(*) AS BIGINT) AS failed_payments, CAST(count(*) FILTER (WHERE rec) AS BIGINT) AS recovered_payments,
  100.0 * count(*) FILTER (WHERE rec) / count(*) AS recovery_rate
FROM f GROUP BY ALL
