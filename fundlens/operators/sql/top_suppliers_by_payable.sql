-- The 20 suppliers with the largest payable amount in approved requests.
WITH totals AS (
  SELECT supplier_id, CAST(coalesce(sum(payable_amount), 0) AS DECIMAL(28, 2)) AS payable_total
  FROM payment_requests
  WHERE second_approved_at > TIMESTAMP '2026-03-15 00:00:00' AND is_new_registration = true
    AND description IS NOT NULL AND NOT contains(lower(description), 'margem')
    AND supplier_id IS NOT NULL
  GROUP BY supplier_id
), ranked AS (
  SELECT supplier_id, payable_total,
         CAST(row_number() OVER (ORDER BY payable_total DESC, supplier_id ASC) AS INTEGER) AS rank
  FROM totals
)
SELECT r.rank, r.supplier_id, s.supplier_name, r.payable_total
FROM ranked r LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
WHERE r.rank <= 20
