-- Per fund: active unsettled bills due before 2026-03-15.
SELECT fund_id, count(*) AS overdue_bills, min(original_due_at) AS oldest_due_at
FROM bills
WHERE is_active = true AND settled_at IS NULL AND original_due_at < TIMESTAMP '2026-03-15 00:00:00'
GROUP BY fund_id
