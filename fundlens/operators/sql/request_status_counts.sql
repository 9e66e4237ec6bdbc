-- Requests per fund by approval stage.
SELECT fund_id,
       count(*) FILTER (WHERE cleared_at IS NULL AND third_approved_at IS NULL AND second_approved_at IS NULL) AS open,
       count(*) FILTER (WHERE cleared_at IS NULL AND third_approved_at IS NULL AND second_approved_at IS NOT NULL) AS approved_2,
       count(*) FILTER (WHERE cleared_at IS NULL AND third_approved_at IS NOT NULL) AS approved_3,
       count(*) FILTER (WHERE cleared_at IS NOT NULL) AS cleared
FROM payment_requests
GROUP BY fund_id
