-- Account type values the reports will not recognise, per table.
SELECT 'bills' AS table_name, account_type, count(*) AS rows FROM bills
WHERE account_type IS NULL OR account_type NOT IN ('SPDX', 'OTHER', 'CP') GROUP BY account_type
UNION ALL
SELECT 'payment_requests', account_type, count(*) FROM payment_requests
WHERE account_type IS NULL OR account_type NOT IN ('SPDX', 'OTHER', 'CP') GROUP BY account_type
UNION ALL
SELECT 'transfers', account_type, count(*) FROM transfers
WHERE account_type IS NULL OR account_type NOT IN ('SPDX', 'OTHER', 'CP') GROUP BY account_type
