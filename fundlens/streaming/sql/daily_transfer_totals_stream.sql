-- Per fund and movement day: credit, debit and count of distinct on-time transfers.
WITH t AS (
  SELECT DISTINCT * FROM transfers
  WHERE NOT (loaded_at > moved_at + INTERVAL 7 DAY)
)
SELECT fund_id, CAST(moved_at AS DATE) AS day,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'CRED'), 0) AS DECIMAL(28, 2)) AS credit,
       CAST(coalesce(sum(amount) FILTER (WHERE direction IS NOT NULL AND direction <> 'CRED'), 0) AS DECIMAL(28, 2)) AS debit,
       count(*) AS transfers
FROM t
GROUP BY fund_id, CAST(moved_at AS DATE)
