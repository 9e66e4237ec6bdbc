-- Per fund and calendar month: reported-account money in and out by when it moved.
WITH parts AS (
  SELECT fund_id, CAST(date_trunc('month', settled_at) AS DATE) AS month,
         coalesce(paid_amount, 0) AS receipts, 0 AS t_in, 0 AS t_out, 0 AS cleared, 0 AS fees
  FROM bills
  WHERE is_active = true AND account_type = 'SPDX' AND settled_at IS NOT NULL
    AND NOT coalesce(list_contains(charge_types, 12), false)
  UNION ALL
  SELECT fund_id, CAST(date_trunc('month', cleared_at) AS DATE), 0, 0, 0,
         coalesce(receivable_amount, 0) + coalesce(bank_fee, 0), 0
  FROM payment_requests
  WHERE is_enabled = true AND account_type = 'SPDX' AND cleared_at IS NOT NULL AND fund_id IS NOT NULL
  UNION ALL
  SELECT fund_id, CAST(date_trunc('month', charged_at) AS DATE), 0, 0, 0, 0, amount
  FROM bank_fees WHERE bill_id IN (SELECT bill_id FROM bills WHERE account_type = 'SPDX')
  UNION ALL
  SELECT fund_id, CAST(date_trunc('month', moved_at) AS DATE), 0,
         CASE WHEN direction = 'CRED' THEN coalesce(amount, 0) ELSE 0 END,
         CASE WHEN direction IS NOT NULL AND direction <> 'CRED' THEN coalesce(amount, 0) ELSE 0 END, 0, 0
  FROM (SELECT DISTINCT * FROM transfers) WHERE account_type = 'SPDX'
)
SELECT fund_id, month,
       CAST(sum(receipts) AS DECIMAL(28, 2)) AS receipts,
       CAST(sum(t_in) AS DECIMAL(28, 2)) AS transfer_in,
       CAST(sum(t_out) AS DECIMAL(28, 2)) AS transfer_out,
       CAST(sum(cleared) AS DECIMAL(28, 2)) AS cleared_outflow,
       CAST(sum(fees) AS DECIMAL(28, 2)) AS bank_fees,
       CAST(sum(receipts) + sum(t_in) - sum(cleared) - sum(fees) - sum(t_out) AS DECIMAL(38, 2)) AS net
FROM parts
WHERE fund_id IS NOT NULL
GROUP BY fund_id, month
