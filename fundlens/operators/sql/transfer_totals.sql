-- Incoming and outgoing transfers per fund, every delivered row counted.
SELECT fund_id,
       CAST(sum(CASE WHEN direction = 'CRED' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS transfer_in,
       CAST(sum(CASE WHEN direction IS NOT NULL AND direction <> 'CRED' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS transfer_out
FROM transfers
WHERE account_type = 'SPDX'
GROUP BY fund_id
