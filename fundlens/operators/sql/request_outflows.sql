-- Pending and cleared outflows of enabled requests on the reported account type.
SELECT fund_id,
       CAST(sum(CASE WHEN cleared_at IS NULL AND third_approved_at IS NOT NULL
                     THEN coalesce(receivable_amount, 0) + coalesce(bank_fee, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS pending_outflow,
       CAST(sum(CASE WHEN cleared_at IS NOT NULL
                     THEN coalesce(receivable_amount, 0) + coalesce(bank_fee, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS cleared_outflow
FROM payment_requests
WHERE is_enabled = true AND account_type = 'SPDX'
GROUP BY fund_id
