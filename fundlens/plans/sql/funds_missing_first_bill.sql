-- Projection-scope funds without an active bill.
SELECT s.fund_id, s.franchise_id, s.franchise_name
FROM (/*include:projection_scope*/) AS s
WHERE s.fund_id NOT IN (SELECT fund_id FROM bills WHERE is_active = true AND fund_id IS NOT NULL)
