-- Funds whose replanned fee differs from the initial fee.
WITH piv AS (
  SELECT fund_id,
         max(amount) FILTER (WHERE fee_type = 6) AS initial_fee,
         max(amount) FILTER (WHERE fee_type = 4) AS replanned_fee
  FROM fund_fees WHERE fee_type IN (4, 6) GROUP BY fund_id
)
SELECT fund_id, initial_fee, replanned_fee,
       CAST(replanned_fee - initial_fee AS DECIMAL(19, 2)) AS change,
       CASE WHEN initial_fee <> 0 THEN CAST(replanned_fee - initial_fee AS DOUBLE) / CAST(initial_fee AS DOUBLE) END AS change_ratio
FROM piv
WHERE initial_fee IS NOT NULL AND replanned_fee IS NOT NULL AND initial_fee <> replanned_fee
