-- Per fund and coming month: receipts expected from open bills and the balance they lead to.
WITH balance AS (
/*include:fund_balance*/
), expected AS (
  SELECT b.fund_id, CAST(date_trunc('month', b.original_due_at) AS DATE) AS month, a.billed_amount
  FROM bills b LEFT JOIN bill_amounts a ON a.bill_id = b.bill_id
  WHERE b.is_active = true AND b.account_type = 'SPDX' AND NOT coalesce(list_contains(b.charge_types, 12), false)
    AND b.settled_at IS NULL AND b.original_due_at >= TIMESTAMP '2026-03-15 00:00:00'
), months AS (
  SELECT fund_id, DATE '2026-03-01' AS month FROM funds UNION SELECT fund_id, month FROM expected
), counted AS (
  SELECT f.fund_id, m.month, f.ball_at, b.projected_balance,
         (SELECT count(*) FROM expected e WHERE e.fund_id = m.fund_id AND e.month = m.month) AS n,
         coalesce((SELECT sum(billed_amount) FROM expected e WHERE e.fund_id = m.fund_id AND e.month = m.month), 0) AS receipts,
         coalesce((SELECT sum(billed_amount) FROM expected e WHERE e.fund_id = m.fund_id AND e.month <= m.month), 0) AS so_far
  FROM months m JOIN funds f ON f.fund_id = m.fund_id JOIN balance b ON b.fund_id = m.fund_id
)
SELECT fund_id, month, n AS expected_bills, projected_balance + so_far - receipts AS opening_balance,
       receipts AS expected_receipts, projected_balance + so_far AS closing_balance,
       coalesce(CAST(month AS TIMESTAMP) > ball_at, false) AS after_ball
FROM counted
