-- Distinct transfers that arrived more than two days after they happened.
SELECT DISTINCT transfer_id, fund_id, amount, moved_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(moved_at)) // 1000000 AS delay_seconds
FROM transfers
WHERE epoch_us(loaded_at) - epoch_us(moved_at) > 172800000000
