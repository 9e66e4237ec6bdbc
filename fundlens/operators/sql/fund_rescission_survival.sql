-- Per client type: the share of funds not yet rescinding after each number of days.
WITH entries AS (
  SELECT * FROM fund_status_changes WHERE changed_at < TIMESTAMP '2026-03-15 00:00:00'
), observed AS (
  SELECT f.client_type, min(e.changed_at) AS start,
         arg_min(e.status, (e.changed_at, e.change_id)) FILTER (WHERE e.status IN (10, 11, 12)) AS ending,
         coalesce(min(e.changed_at) FILTER (WHERE e.status IN (10, 11, 12)), TIMESTAMP '2026-03-15 00:00:00') AS stop
  FROM entries e JOIN funds f ON f.fund_id = e.fund_id GROUP BY f.fund_id, f.client_type
), lasted AS (
  SELECT client_type, (epoch_us(stop) - epoch_us(start)) // 86400000000 AS duration_days, coalesce(ending IN (10, 11), false) AS rescinds
  FROM observed
), points AS (
  SELECT d.client_type, d.duration_days, d.rescinded,
         (SELECT count(*) FROM lasted l WHERE l.client_type IS NOT DISTINCT FROM d.client_type AND l.duration_days >= d.duration_days) AS at_risk
  FROM (SELECT client_type, duration_days, count(*) AS rescinded FROM lasted WHERE rescinds GROUP BY ALL) d
)
SELECT client_type, duration_days, at_risk, rescinded,
       product(1 - rescinded / at_risk) OVER (PARTITION BY client_type ORDER BY duration_days) AS survival
FROM points
