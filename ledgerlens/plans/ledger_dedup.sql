-- The ledger without re-sent copies: the smallest row_id of each set of equal rows.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id, date, revenue, status, last_activity_date,
      support_ticket_text, visitors, returns, carts_started, carts_completed, is_fraud, interest_income,
      interest_expense, payment_status, cogs, avg_inventory, staff_count, plan_type, acquisition_channel,
      region, category, product_name ORDER BY row_id) AS rn
  FROM payments)
WHERE rn = 1
