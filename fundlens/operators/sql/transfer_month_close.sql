-- Transfers by the month in which they arrived, with the balance at its end.
WITH moves AS (
  SELECT fund_id, CAST(date_trunc('month', loaded_at) AS DATE) AS month,
         date_trunc('month', moved_at) < date_trunc('month', loaded_at) AS late,
         CASE WHEN direction = 'CRED' THEN coalesce(amount, 0)
              WHEN direction IS NOT NULL THEN -coalesce(amount, 0) ELSE 0 END AS signed
  FROM (SELECT DISTINCT * FROM transfers) WHERE account_type = 'SPDX'
)
SELECT fund_id, month,
       CAST(coalesce(sum(signed) FILTER (NOT late), 0) AS DECIMAL(28, 2)) AS regular_net,
       count(*) FILTER (late) AS late_transfers,
       CAST(coalesce(sum(signed) FILTER (late), 0) AS DECIMAL(28, 2)) AS late_net,
       CAST(sum(sum(signed)) OVER (PARTITION BY fund_id ORDER BY month) AS DECIMAL(38, 2)) AS closing_balance
FROM moves
GROUP BY fund_id, month
