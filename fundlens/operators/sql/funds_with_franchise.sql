-- Funds with their franchise; funds of unknown franchises are absent.
SELECT f.fund_id, f.fund_name, f.franchise_id, fr.franchise_name, fr.category, fr.franchise_tax_id
FROM funds f
JOIN franchises fr ON fr.franchise_id = f.franchise_id
