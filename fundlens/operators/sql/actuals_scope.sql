-- Funds the actuals report may list, with the mirror-fund exceptions.
WITH named AS (
  SELECT f.*, coalesce(contains(lower(f.fund_name), 'fundo espelho'), false) AS mirror
  FROM funds f
)
SELECT n.fund_id, n.franchise_id, n.mirror AS is_mirror
FROM named n
JOIN franchises fr ON fr.franchise_id = n.franchise_id
WHERE fr.category = '2'
  AND n.is_active = true
  AND n.is_advisory_only = false
  AND n.collection_portfolio IN (2428, 2574, 2248, 2485)
  AND (n.client_type IN (15, 17) OR (n.client_type = 16 AND n.mirror))
  AND (n.is_test = false OR n.mirror)
