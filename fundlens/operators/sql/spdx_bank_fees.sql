-- Bank fee rows whose bill is on the reported account type, repeats kept.
SELECT bf.bill_id, bf.fund_id, bf.amount, bf.charged_at
FROM bank_fees bf
WHERE bf.bill_id IN (SELECT bill_id FROM bills WHERE account_type = 'SPDX')
