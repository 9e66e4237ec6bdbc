-- Bank fees booked to a different fund than their bill's.
SELECT bf.bill_id, bf.fund_id AS fee_fund_id, b.fund_id AS bill_fund_id,
       count(*) AS fee_rows, CAST(sum(bf.amount) AS DECIMAL(28, 2)) AS amount
FROM bank_fees bf
JOIN bills b ON b.bill_id = bf.bill_id
WHERE bf.fund_id IS DISTINCT FROM b.fund_id
GROUP BY bf.bill_id, bf.fund_id, b.fund_id
