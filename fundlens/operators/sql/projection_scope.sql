-- Funds the projection report may list: live portfolio funds of event-fund franchises.
SELECT f.fund_id, f.franchise_id, fr.franchise_name
FROM funds f
JOIN franchises fr ON fr.franchise_id = f.franchise_id
WHERE fr.category = '2'
  AND f.client_type IN (15, 17)
  AND f.is_test = false
  AND f.is_advisory_only = false
  AND f.is_active = true
  AND f.status NOT IN (10, 11)
