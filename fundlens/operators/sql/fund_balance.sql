-- Credit, debit and projected balance of every fund from the four ledgers.
WITH r AS (
  SELECT fund_id, sum(paid_amount) AS receipts FROM bills
  WHERE is_active = true AND account_type = 'SPDX' AND settled_at IS NOT NULL
    AND NOT coalesce(list_contains(charge_types, 12), false)
  GROUP BY fund_id
), o AS (
  SELECT fund_id,
         sum(CASE WHEN cleared_at IS NULL AND third_approved_at IS NOT NULL
                  THEN coalesce(receivable_amount, 0) + coalesce(bank_fee, 0) ELSE 0 END) AS pending,
         sum(CASE WHEN cleared_at IS NOT NULL
                  THEN coalesce(receivable_amount, 0) + coalesce(bank_fee, 0) ELSE 0 END) AS cleared
  FROM payment_requests WHERE is_enabled = true AND account_type = 'SPDX' GROUP BY fund_id
), b AS (
  SELECT fund_id, sum(amount) AS fees FROM bank_fees
  WHERE bill_id IN (SELECT bill_id FROM bills WHERE account_type = 'SPDX') GROUP BY fund_id
), t AS (
  SELECT fund_id,
         sum(CASE WHEN direction = 'CRED' THEN amount ELSE 0 END) AS t_in,
         sum(CASE WHEN direction IS NOT NULL AND direction <> 'CRED' THEN amount ELSE 0 END) AS t_out
  FROM transfers WHERE account_type = 'SPDX' GROUP BY fund_id
), terms AS (
  SELECT f.fund_id,
         coalesce(r.receipts, 0) + coalesce(t.t_in, 0) AS credit,
         coalesce(o.pending, 0) + coalesce(o.cleared, 0) + coalesce(b.fees, 0) + coalesce(t.t_out, 0) AS debit
  FROM funds f
  LEFT JOIN r ON r.fund_id = f.fund_id
  LEFT JOIN o ON o.fund_id = f.fund_id
  LEFT JOIN b ON b.fund_id = f.fund_id
  LEFT JOIN t ON t.fund_id = f.fund_id
)
SELECT fund_id,
       CAST(credit AS DECIMAL(38, 2)) AS total_credit,
       CAST(debit AS DECIMAL(38, 2)) AS total_debit,
       CAST(credit - debit AS DECIMAL(38, 2)) AS projected_balance
FROM terms
