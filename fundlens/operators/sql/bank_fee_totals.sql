-- Bank fees per fee-row fund.
SELECT bf.fund_id, CAST(sum(bf.amount) AS DECIMAL(28, 2)) AS bank_fee_total
FROM bank_fees bf
WHERE bf.bill_id IN (SELECT bill_id FROM bills WHERE account_type = 'SPDX')
GROUP BY bf.fund_id
