-- Fee entries repeating fund, type and amount.
SELECT fund_id, fee_type, amount, count(*) AS entries, min(created_at) AS first_created_at
FROM fund_fees
GROUP BY fund_id, fee_type, amount
HAVING count(*) > 1
