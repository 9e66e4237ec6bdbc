-- First page (limit 5000, offset 0) of the fee payment report, null funds last.
SELECT * FROM (/*include:fee_payments*/) AS report
ORDER BY fund_id ASC NULLS LAST, request_id ASC NULLS LAST, payee_id ASC NULLS LAST,
         service_name ASC NULLS LAST, item_name ASC NULLS LAST
LIMIT 5000 OFFSET 0
