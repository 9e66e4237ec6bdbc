-- Requests approved a second time after the cutoff, new registrations, description without 'margem'.
SELECT request_id, fund_id, supplier_id, second_approved_at, description
FROM payment_requests
WHERE second_approved_at > TIMESTAMP '2026-03-15 00:00:00'
  AND is_new_registration = true
  AND description IS NOT NULL
  AND NOT contains(lower(description), 'margem')
