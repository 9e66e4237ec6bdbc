-- Per reference: non-null values checked and those matching no key.
WITH refs AS (
  SELECT 'funds.franchise_id' AS reference, franchise_id AS v, franchise_id IN (SELECT franchise_id FROM franchises) AS hit FROM funds WHERE franchise_id IS NOT NULL
  UNION ALL SELECT 'suppliers.franchise_id', franchise_id, franchise_id IN (SELECT franchise_id FROM franchises) FROM suppliers WHERE franchise_id IS NOT NULL
  UNION ALL SELECT 'members.fund_id', fund_id, fund_id IN (SELECT fund_id FROM funds) FROM members WHERE fund_id IS NOT NULL
  UNION ALL SELECT 'payment_requests.fund_id', fund_id, fund_id IN (SELECT fund_id FROM funds) FROM payment_requests WHERE fund_id IS NOT NULL
  UNION ALL SELECT 'bills.member_id', member_id, member_id IN (SELECT member_id FROM members) FROM bills WHERE member_id IS NOT NULL
  UNION ALL SELECT 'bank_fees.bill_id', bill_id, bill_id IN (SELECT bill_id FROM bills) FROM bank_fees WHERE bill_id IS NOT NULL
  UNION ALL SELECT 'payment_requests.supplier_id', supplier_id, supplier_id IN (SELECT supplier_id FROM suppliers) FROM payment_requests WHERE supplier_id IS NOT NULL
  UNION ALL SELECT 'payment_requests.payee_ref', payee_ref, payee_ref IN (SELECT payee_id FROM payees) FROM payment_requests WHERE payee_ref IS NOT NULL
  UNION ALL SELECT 'op_catalog.parent_service_id', parent_service_id, parent_service_id IN (SELECT entry_id FROM op_catalog) FROM op_catalog WHERE parent_service_id IS NOT NULL
  UNION ALL SELECT 'contracted_events.member_ids', v, v IN (SELECT member_id FROM members) FROM (SELECT unnest(member_ids) AS v FROM contracted_events) WHERE v IS NOT NULL
  UNION ALL SELECT 'payment_requests.service_ids', v, v IN (SELECT entry_id FROM op_catalog) FROM (SELECT unnest(service_ids) AS v FROM payment_requests) WHERE v IS NOT NULL
  UNION ALL SELECT 'payment_requests.item_ids', v, v IN (SELECT entry_id FROM op_catalog) FROM (SELECT unnest(item_ids) AS v FROM payment_requests) WHERE v IS NOT NULL
)
SELECT reference, count(*) AS checked, count(*) FILTER (WHERE NOT coalesce(hit, false)) AS dangling
FROM refs GROUP BY reference
