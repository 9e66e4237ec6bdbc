-- Requests of enabled suppliers of event-fund franchises with payees (matched by the payee's
-- supplier id) and fund.
SELECT r.request_id, r.fund_id, r.supplier_id, s.supplier_name, fr.franchise_name, fr.franchise_tax_id,
       s.category_name, p.payee_id, p.payee_name, f.fund_name, f.ball_at
FROM payment_requests r
JOIN suppliers s ON s.supplier_id = r.supplier_id AND s.is_enabled = true
JOIN franchises fr ON fr.franchise_id = s.franchise_id AND fr.category = '2'
LEFT JOIN payees p ON p.supplier_id = r.payee_ref
LEFT JOIN funds f ON f.fund_id = r.fund_id
