-- Every dated movement of the four ledgers with the fund's balance after it.
WITH movements AS (
  SELECT fund_id, settled_at AS happened_at, 'receipt' AS kind, bill_id AS source_id, paid_amount AS amount
  FROM (/*include:receipt_bills*/)
  UNION ALL
  SELECT fund_id, moved_at, 'transfer', transfer_id,
         CASE WHEN direction = 'CRED' THEN amount WHEN direction IS NOT NULL THEN -amount END
  FROM (SELECT DISTINCT * FROM transfers) WHERE account_type = 'SPDX'
  UNION ALL
  SELECT fund_id, cleared_at, 'request', request_id, -(coalesce(receivable_amount, 0) + coalesce(bank_fee, 0))
  FROM payment_requests WHERE is_enabled AND account_type = 'SPDX' AND cleared_at IS NOT NULL
  UNION ALL
  SELECT fund_id, charged_at, 'bank_fee', bill_id, -amount FROM (/*include:spdx_bank_fees*/)
)
SELECT fund_id, happened_at, kind, source_id, CAST(amount AS DECIMAL(28, 2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY fund_id ORDER BY happened_at, kind, source_id, amount
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS balance
FROM movements
WHERE fund_id IS NOT NULL AND amount IS NOT NULL
