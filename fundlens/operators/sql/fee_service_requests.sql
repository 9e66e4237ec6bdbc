-- Requests with at least one (service, item) pair matching the fee services by exact name.
WITH svc AS (
  SELECT DISTINCT request_id, sid AS service_id FROM (
    SELECT request_id,
           unnest(CASE WHEN service_ids IS NULL OR len(service_ids) = 0 THEN [NULL::BIGINT] ELSE service_ids END) AS sid
    FROM payment_requests)
), itm AS (
  SELECT DISTINCT request_id, iid AS item_id FROM (
    SELECT request_id,
           unnest(CASE WHEN item_ids IS NULL OR len(item_ids) = 0 THEN [NULL::BIGINT] ELSE item_ids END) AS iid
    FROM payment_requests)
), lines AS (
  SELECT s.request_id, cs.entry_name AS service_name, cp.entry_name AS parent_service_name
  FROM svc s
  JOIN itm i ON i.request_id = s.request_id
  LEFT JOIN op_catalog cs ON cs.entry_id = s.service_id
  LEFT JOIN op_catalog ci ON ci.entry_id = i.item_id
  LEFT JOIN op_catalog cp ON cp.entry_id = ci.parent_service_id
)
SELECT request_id, count(*) AS matching_pairs
FROM lines
WHERE service_name IN ('FEE/CERIMONIAL - MC FRANQUIA %', '%%CERIMONIAL VIVA%%')
   OR parent_service_name = 'FEE/CERIMONIAL - MC FRANQUIA %'
GROUP BY request_id
