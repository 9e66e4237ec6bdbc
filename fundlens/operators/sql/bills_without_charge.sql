-- Bills none of whose charges is of type 12.
SELECT bill_id, fund_id, member_id, is_active, account_type, paid_amount, settled_at
FROM bills
WHERE NOT coalesce(list_contains(charge_types, 12), false)
