-- Funds with the fee in force; funds without an initial or replanned fee are absent.
SELECT f.fund_id, f.fund_name, f.budget, c.current_fee
FROM funds f
JOIN (
  SELECT fund_id,
         CASE WHEN bool_or(fee_type = 4) THEN max(amount) FILTER (WHERE fee_type = 4)
              ELSE max(amount) FILTER (WHERE fee_type = 6) END AS current_fee
  FROM fund_fees WHERE fee_type IN (4, 6) GROUP BY fund_id
) c ON c.fund_id = f.fund_id
