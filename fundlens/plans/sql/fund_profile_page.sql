-- First page (limit 5000, offset 0) of the fund profile report in fund order.
SELECT * FROM (/*include:fund_profile*/) AS report
ORDER BY fund_id ASC NULLS LAST
LIMIT 5000 OFFSET 0
