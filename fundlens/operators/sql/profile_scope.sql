-- Active funds of event-fund franchises and whether member metrics apply.
SELECT f.fund_id,
       (coalesce(f.client_type = 15, false) AND NOT coalesce(f.is_test, false)) AS in_metric_scope
FROM funds f
JOIN franchises fr ON fr.franchise_id = f.franchise_id
WHERE fr.category = '2' AND f.is_active = true
