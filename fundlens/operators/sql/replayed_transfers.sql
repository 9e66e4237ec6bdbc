-- Replayed deliveries per fund.
SELECT fund_id, count(*) AS rows, count(DISTINCT transfer_id) AS distinct_transfers,
       count(*) - count(DISTINCT transfer_id) AS replays
FROM transfers
GROUP BY fund_id
HAVING count(*) > count(DISTINCT transfer_id)
