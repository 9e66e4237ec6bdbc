-- Tax document and own-unit label of each supplier.
SELECT supplier_id, coalesce(company_tax_id, person_tax_id) AS supplier_document,
       CASE WHEN is_own_unit = false THEN 'Não' ELSE 'Sim' END AS own_unit_label
FROM suppliers
