-- Receipts and cleared requests of a fund as stretches of its running total, joined where they overlap.
WITH receipts AS (
  SELECT fund_id, bill_id, paid_amount AS amount, sum(paid_amount) OVER (PARTITION BY fund_id ORDER BY settled_at, bill_id ROWS UNBOUNDED PRECEDING) AS stop
  FROM bills
  WHERE is_active AND account_type = 'SPDX' AND settled_at IS NOT NULL AND NOT coalesce(list_contains(charge_types, 12), false)
    AND paid_amount > 0 AND fund_id IS NOT NULL
), valued AS (
  SELECT fund_id, request_id, cleared_at, coalesce(receivable_amount, 0) + coalesce(bank_fee, 0) AS amount
  FROM payment_requests WHERE is_enabled AND account_type = 'SPDX' AND cleared_at IS NOT NULL AND fund_id IS NOT NULL
), requests AS (
  SELECT fund_id, request_id, amount, sum(amount) OVER (PARTITION BY fund_id ORDER BY cleared_at, request_id ROWS UNBOUNDED PRECEDING) AS stop
  FROM valued WHERE amount > 0
), paid AS (
  SELECT r.fund_id, r.bill_id, q.request_id, least(r.stop, q.stop) - greatest(r.stop - r.amount, q.stop - q.amount) AS part
  FROM receipts r JOIN requests q ON q.fund_id = r.fund_id AND r.stop > q.stop - q.amount AND q.stop > r.stop - r.amount
), ends AS (
  SELECT fund_id, max(received) AS received, max(requested) AS requested
  FROM (SELECT fund_id, stop AS received, 0 AS requested FROM receipts UNION ALL SELECT fund_id, 0, stop FROM requests) GROUP BY fund_id
)
SELECT fund_id, bill_id, request_id, CAST(sum(part) AS DECIMAL(28,2)) AS allocated_amount
FROM (
  SELECT * FROM paid
  UNION ALL SELECT r.fund_id, bill_id, NULL, least(r.amount, r.stop - requested) FROM receipts r JOIN ends USING (fund_id) WHERE r.stop > requested
  UNION ALL SELECT q.fund_id, NULL, request_id, least(q.amount, q.stop - received) FROM requests q JOIN ends USING (fund_id) WHERE q.stop > received
)
GROUP BY fund_id, bill_id, request_id
