-- Every midnight of every fund recounted from its bills, then the largest total.
WITH midnights AS (
  SELECT fund_id, unnest(generate_series(date_trunc('day', min(original_due_at)), TIMESTAMP '2026-03-15', INTERVAL 1 DAY)) AS midnight
  FROM bills GROUP BY fund_id
), totals AS (
  SELECT m.fund_id, m.midnight, count(*) AS n, coalesce(sum(a.billed_amount), 0) AS total
  FROM midnights m
  JOIN bills b ON b.fund_id IS NOT DISTINCT FROM m.fund_id AND b.is_active AND b.original_due_at < m.midnight
    AND (b.settled_at IS NULL OR b.settled_at > m.midnight)
  LEFT JOIN bill_amounts a ON a.bill_id = b.bill_id
  GROUP BY m.fund_id, m.midnight
)
SELECT fund_id, CAST(midnight AS DATE) AS peak_day, CAST(total AS DECIMAL(28,2)) AS peak_amount, n AS peak_bills
FROM totals QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY total DESC, midnight) = 1
