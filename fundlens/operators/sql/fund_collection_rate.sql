-- Per fund and month due: amount billed against amount settled.
SELECT b.fund_id, CAST(date_trunc('month', b.original_due_at) AS DATE) AS month, count(*) AS bills,
       count(*) - count(a.billed_amount) AS unpriced_bills,
       CAST(coalesce(sum(a.billed_amount), 0) AS DECIMAL(28, 2)) AS billed_total,
       CAST(coalesce(sum(b.paid_amount) FILTER (WHERE b.settled_at IS NOT NULL AND a.billed_amount IS NOT NULL), 0) AS DECIMAL(28, 2)) AS settled_total,
       CAST(coalesce(sum(b.paid_amount) FILTER (WHERE b.settled_at IS NOT NULL AND a.billed_amount IS NOT NULL), 0) AS DOUBLE)
         / nullif(CAST(sum(a.billed_amount) AS DOUBLE), 0) AS collection_rate
FROM bills b LEFT JOIN bill_amounts a ON a.bill_id = b.bill_id
WHERE b.is_active = true AND b.account_type = 'SPDX' AND NOT coalesce(list_contains(b.charge_types, 12), false)
GROUP BY ALL
