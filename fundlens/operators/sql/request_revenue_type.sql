-- Requests of known funds classed by whole days from clearing to the ball.
WITH d AS (
  SELECT r.request_id, r.fund_id,
         CAST(trunc((epoch_us(f.ball_at) - epoch_us(r.cleared_at)) / 86400000000.0) AS INTEGER) AS days
  FROM payment_requests r JOIN funds f ON f.fund_id = r.fund_id
)
SELECT request_id, fund_id, days AS days_before_ball,
       CASE WHEN days < 90 THEN 'ULTIMA PARCELA' ELSE 'ANTECIPAÇÃO' END AS revenue_type
FROM d
