-- Per fund: credit and debit of distinct reported-account transfers and their net.
WITH t AS (SELECT DISTINCT * FROM transfers WHERE account_type = 'SPDX')
SELECT fund_id,
       CAST(sum(CASE WHEN direction = 'CRED' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS transfer_in,
       CAST(sum(CASE WHEN direction IS NOT NULL AND direction <> 'CRED' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS transfer_out,
       CAST(sum(CASE WHEN direction = 'CRED' THEN coalesce(amount, 0) ELSE 0 END)
            - sum(CASE WHEN direction IS NOT NULL AND direction <> 'CRED' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(29, 2)) AS net
FROM t
GROUP BY fund_id
