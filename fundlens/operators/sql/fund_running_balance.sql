-- Per fund and day: transfer net of the day and the running balance.
WITH daily AS (
  SELECT fund_id, CAST(moved_at AS DATE) AS day,
         sum(CASE WHEN direction = 'CRED' THEN coalesce(amount, 0)
                  WHEN direction IS NOT NULL THEN -coalesce(amount, 0) ELSE 0 END) AS net
  FROM (SELECT DISTINCT * FROM transfers) WHERE account_type = 'SPDX'
  GROUP BY fund_id, CAST(moved_at AS DATE)
)
SELECT fund_id, day, CAST(net AS DECIMAL(28, 2)) AS day_net,
       CAST(sum(net) OVER (PARTITION BY fund_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_balance
FROM daily
