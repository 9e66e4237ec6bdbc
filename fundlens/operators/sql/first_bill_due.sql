-- Earliest original due date of each fund's active bills.
SELECT fund_id, min(original_due_at) AS first_due_at
FROM bills WHERE is_active = true
GROUP BY fund_id
