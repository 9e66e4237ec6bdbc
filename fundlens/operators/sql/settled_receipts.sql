-- Receipts per fund.
SELECT fund_id, CAST(sum(paid_amount) AS DECIMAL(28, 2)) AS receipts
FROM bills
WHERE is_active = true AND account_type = 'SPDX' AND settled_at IS NOT NULL
  AND NOT coalesce(list_contains(charge_types, 12), false)
GROUP BY fund_id
