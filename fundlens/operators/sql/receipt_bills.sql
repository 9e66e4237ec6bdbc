-- Bills whose payment is a receipt.
SELECT bill_id, fund_id, paid_amount, settled_at
FROM bills
WHERE is_active = true AND account_type = 'SPDX' AND settled_at IS NOT NULL
  AND NOT coalesce(list_contains(charge_types, 12), false)
