-- Each bank fee with the settlement of its bill.
SELECT f.bill_id, f.fund_id, f.amount, f.charged_at, b.settled_at, b.paid_amount
FROM bank_fees f LEFT JOIN (FROM bills WHERE settled_at IS NOT NULL) b ON b.bill_id = f.bill_id
