-- First page (limit 5000, offset 0) of the projection report in fund order.
SELECT * FROM (/*include:portfolio_projection*/) AS report
ORDER BY fund_id ASC NULLS LAST, initial_fee ASC NULLS LAST
LIMIT 5000 OFFSET 0
