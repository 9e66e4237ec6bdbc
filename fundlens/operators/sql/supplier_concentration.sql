-- Each franchise's suppliers by approved payable amount, with their shares.
WITH totals AS (
  SELECT f.franchise_id, r.supplier_id, CAST(coalesce(sum(r.payable_amount), 0) AS DECIMAL(28, 2)) AS payable_total
  FROM payment_requests r JOIN funds f ON f.fund_id = r.fund_id
  WHERE r.second_approved_at > TIMESTAMP '2026-03-15 00:00:00' AND r.is_new_registration = true
    AND r.description IS NOT NULL AND NOT contains(lower(r.description), 'margem') AND r.supplier_id IS NOT NULL
  GROUP BY f.franchise_id, r.supplier_id
), ranked AS (
  SELECT *, row_number() OVER w AS supplier_rank, sum(payable_total) OVER w AS so_far,
         sum(payable_total) OVER (PARTITION BY franchise_id) AS total
  FROM totals WINDOW w AS (PARTITION BY franchise_id ORDER BY payable_total DESC, supplier_id ROWS UNBOUNDED PRECEDING)
)
SELECT r.franchise_id, supplier_rank, r.supplier_id, s.supplier_name, payable_total,
       CAST(payable_total AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS share,
       CAST(so_far AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cumulative_share
FROM ranked r LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
