-- Per clearing month: requests cleared and their lag in days from third approval.
SELECT CAST(date_trunc('month', cleared_at) AS DATE) AS month, count(*) AS requests,
       avg((epoch_us(cleared_at) - epoch_us(third_approved_at)) / 86400000000.0) AS avg_lag_days,
       max((epoch_us(cleared_at) - epoch_us(third_approved_at)) / 86400000000.0) AS max_lag_days
FROM payment_requests
WHERE third_approved_at IS NOT NULL AND cleared_at IS NOT NULL
GROUP BY 1
