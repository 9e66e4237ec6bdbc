-- The fee in force: the largest replanned amount if any replanned entry exists, else the largest initial one.
SELECT fund_id,
       CASE WHEN bool_or(fee_type = 4) THEN max(amount) FILTER (WHERE fee_type = 4)
            ELSE max(amount) FILTER (WHERE fee_type = 6) END AS current_fee
FROM fund_fees
WHERE fee_type IN (4, 6)
GROUP BY fund_id
