-- Largest initial (6) and replanned (4) fee per fund with either.
SELECT fund_id,
       max(amount) FILTER (WHERE fee_type = 6) AS initial_fee,
       max(amount) FILTER (WHERE fee_type = 4) AS replanned_fee
FROM fund_fees
WHERE fee_type IN (4, 6)
GROUP BY fund_id
