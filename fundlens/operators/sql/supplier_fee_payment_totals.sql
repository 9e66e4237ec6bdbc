-- Per supplier: distinct fee payment requests and their amount, once per request.
WITH per_request AS (
  SELECT DISTINCT supplier_id, supplier_name, request_id, payable_amount
  FROM (/*include:fee_payments*/) AS fp
)
SELECT supplier_id, max(supplier_name) AS supplier_name, count(DISTINCT request_id) AS requests,
       CAST(coalesce(sum(payable_amount), 0) AS DECIMAL(28, 2)) AS payable_total
FROM per_request
GROUP BY supplier_id
