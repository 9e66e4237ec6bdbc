-- Per fund and month of second approval: fee payment requests and their amount.
WITH rows AS (
/*include:fee_payments*/
), requests AS (
  SELECT DISTINCT request_id, fund_id, second_approved_at, payable_amount FROM rows
)
SELECT fund_id, CAST(date_trunc('month', second_approved_at) AS DATE) AS month, count(*) AS requests,
       CAST(coalesce(sum(payable_amount), 0) AS DECIMAL(28, 2)) AS payable_total
FROM requests GROUP BY ALL
