-- Every per-fund figure side by side for every fund; missing money and counts are 0.
WITH piv AS (
  SELECT fund_id,
         max(amount) FILTER (WHERE fee_type = 6) AS initial_fee,
         max(amount) FILTER (WHERE fee_type = 4) AS replanned_fee,
         CASE WHEN bool_or(fee_type = 4) THEN max(amount) FILTER (WHERE fee_type = 4)
              ELSE max(amount) FILTER (WHERE fee_type = 6) END AS current_fee
  FROM fund_fees WHERE fee_type IN (4, 6) GROUP BY fund_id
), due AS (
  SELECT fund_id, min(original_due_at) AS first_due_at FROM bills WHERE is_active = true GROUP BY fund_id
), r AS (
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
), hc AS (/*include:main_event_headcount*/),
pva AS (/*include:plan_value_active*/)
SELECT f.fund_id, f.fund_name,
       CAST(coalesce(piv.initial_fee, 0) AS DECIMAL(18, 2)) AS initial_fee,
       CAST(coalesce(piv.replanned_fee, 0) AS DECIMAL(18, 2)) AS replanned_fee,
       CAST(coalesce(piv.current_fee, 0) AS DECIMAL(18, 2)) AS current_fee,
       due.first_due_at,
       CAST(coalesce(r.receipts, 0) AS DECIMAL(28, 2)) AS receipts,
       CAST(coalesce(t.t_in, 0) AS DECIMAL(28, 2)) AS transfer_in,
       CAST(coalesce(t.t_out, 0) AS DECIMAL(28, 2)) AS transfer_out,
       CAST(coalesce(o.pending, 0) AS DECIMAL(28, 2)) AS pending_outflow,
       CAST(coalesce(o.cleared, 0) AS DECIMAL(28, 2)) AS cleared_outflow,
       CAST(coalesce(b.fees, 0) AS DECIMAL(28, 2)) AS bank_fee_total,
       CAST(coalesce(r.receipts, 0) + coalesce(t.t_in, 0) AS DECIMAL(38, 2)) AS total_credit,
       CAST(coalesce(o.pending, 0) + coalesce(o.cleared, 0) + coalesce(b.fees, 0) + coalesce(t.t_out, 0) AS DECIMAL(38, 2)) AS total_debit,
       CAST(coalesce(r.receipts, 0) + coalesce(t.t_in, 0)
            - (coalesce(o.pending, 0) + coalesce(o.cleared, 0) + coalesce(b.fees, 0) + coalesce(t.t_out, 0)) AS DECIMAL(38, 2)) AS projected_balance,
       coalesce(hc.main_event_members, 0) AS main_event_members,
       CAST(coalesce(pva.plan_value_total, 0) AS DECIMAL(28, 2)) AS plan_value_total
FROM funds f
LEFT JOIN piv ON piv.fund_id = f.fund_id
LEFT JOIN due ON due.fund_id = f.fund_id
LEFT JOIN r ON r.fund_id = f.fund_id
LEFT JOIN o ON o.fund_id = f.fund_id
LEFT JOIN b ON b.fund_id = f.fund_id
LEFT JOIN t ON t.fund_id = f.fund_id
LEFT JOIN hc ON hc.fund_id = f.fund_id
LEFT JOIN pva ON pva.fund_id = f.fund_id
