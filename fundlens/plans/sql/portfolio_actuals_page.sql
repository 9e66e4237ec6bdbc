-- First page (limit 5000, offset 0) of the actuals report in fund order.
SELECT * FROM (/*include:portfolio_actuals*/) AS report
ORDER BY fund_id ASC NULLS LAST
LIMIT 5000 OFFSET 0
