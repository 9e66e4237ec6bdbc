-- The stored feed: one row per distinct transfer (replays are exact copies).
SELECT DISTINCT transfer_id, fund_id, direction, amount, account_type, moved_at, loaded_at
FROM transfers
