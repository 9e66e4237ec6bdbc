-- Suppliers with a twin, found by comparing every two suppliers.
WITH named AS (
  SELECT supplier_id, supplier_name,
         trim(regexp_replace(lower(coalesce(supplier_name, '')), '\s+', ' ', 'g')) AS name,
         nullif(upper(regexp_replace(company_tax_id, '[^A-Za-z0-9]', '', 'g')), '') AS company,
         nullif(upper(regexp_replace(person_tax_id, '[^A-Za-z0-9]', '', 'g')), '') AS person
  FROM suppliers
), pairs AS (
  SELECT a.supplier_id, a.supplier_name, b.supplier_id AS other,
         coalesce(a.company = b.company, false) OR coalesce(a.person = b.person, false) AS shares,
         CASE WHEN a.name = b.name THEN 0 WHEN a.name = '' OR b.name = '' THEN length(a.name || b.name)
              ELSE levenshtein(a.name, b.name) END AS edits,
         greatest(length(a.name), length(b.name)) AS size
  FROM named a JOIN named b ON a.supplier_id <> b.supplier_id
)
SELECT supplier_id, supplier_name, count(*) AS twins,
       first(other ORDER BY shares DESC, edits, other) AS closest_supplier_id,
       first(shares ORDER BY shares DESC, edits, other) AS shares_tax_id,
       first(edits ORDER BY shares DESC, edits, other) AS name_edits
FROM pairs
WHERE shares OR (size > 0 AND 10 * edits <= size)
GROUP BY supplier_id, supplier_name
