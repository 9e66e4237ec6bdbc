-- Rows read, stored, quarantined (null key) and repeated (exact transfer copies) per table.
WITH counts AS (
  SELECT 'franchises' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE franchise_id IS NULL) AS bad, 0 AS repeated FROM franchises
  UNION ALL SELECT 'funds', count(*), count(*) FILTER (WHERE fund_id IS NULL), 0 FROM funds
  UNION ALL SELECT 'fund_fees', count(*), count(*) FILTER (WHERE fee_id IS NULL), 0 FROM fund_fees
  UNION ALL SELECT 'members', count(*), count(*) FILTER (WHERE member_id IS NULL), 0 FROM members
  UNION ALL SELECT 'bills', count(*), count(*) FILTER (WHERE bill_id IS NULL), 0 FROM bills
  UNION ALL SELECT 'bank_fees', count(*), count(*) FILTER (WHERE bill_id IS NULL), 0 FROM bank_fees
  UNION ALL SELECT 'transfers', count(*), count(*) FILTER (WHERE transfer_id IS NULL),
         count(*) FILTER (WHERE transfer_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers WHERE transfer_id IS NOT NULL))
    FROM transfers
  UNION ALL SELECT 'suppliers', count(*), count(*) FILTER (WHERE supplier_id IS NULL), 0 FROM suppliers
  UNION ALL SELECT 'payees', count(*), count(*) FILTER (WHERE payee_id IS NULL), 0 FROM payees
  UNION ALL SELECT 'payment_requests', count(*), count(*) FILTER (WHERE request_id IS NULL), 0 FROM payment_requests
  UNION ALL SELECT 'op_catalog', count(*), count(*) FILTER (WHERE entry_id IS NULL), 0 FROM op_catalog
  UNION ALL SELECT 'contracted_events', count(*), count(*) FILTER (WHERE event_id IS NULL), 0 FROM contracted_events
)
SELECT table_name, rows_read, rows_read - bad - repeated AS rows_stored, bad AS rows_quarantined,
       CAST(repeated AS BIGINT) AS rows_repeated
FROM counts
