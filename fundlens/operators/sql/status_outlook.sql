-- Every fund's status at every month's end, the rates between them, and the shares these lead to.
WITH RECURSIVE ends AS (
  SELECT fund_id, unnest(generate_series(date_trunc('month', min(changed_at)), TIMESTAMP '2026-02-01', INTERVAL 1 MONTH)) AS month
  FROM fund_status_changes GROUP BY fund_id
), held AS (
  SELECT e.fund_id, e.month, arg_max({'status': c.status}, (c.changed_at, c.change_id)).status AS status
  FROM ends e JOIN fund_status_changes c ON c.fund_id = e.fund_id AND c.changed_at < e.month + INTERVAL 1 MONTH GROUP BY ALL
), statuses AS (SELECT DISTINCT status FROM held),
moves AS (
  SELECT a.status AS a, b.status AS b, count(*) AS n FROM held a JOIN held b ON b.fund_id = a.fund_id AND b.month = a.month + INTERVAL 1 MONTH GROUP BY ALL
), rates AS (
  SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS rate FROM moves
  UNION ALL SELECT status, status, 1 FROM statuses s WHERE NOT EXISTS (FROM moves WHERE a IS NOT DISTINCT FROM s.status)
), shares AS (
  SELECT 0 AS ahead, s.status, count(h.fund_id) / (SELECT count(*) FROM held WHERE month = TIMESTAMP '2026-02-01') AS share
  FROM statuses s LEFT JOIN held h ON h.status IS NOT DISTINCT FROM s.status AND h.month = TIMESTAMP '2026-02-01' GROUP BY s.status
  UNION ALL
  SELECT any_value(p.ahead) + 1, t.status, sum(p.share * coalesce(r.rate, 0))
  FROM shares p CROSS JOIN statuses t LEFT JOIN rates r ON r.a IS NOT DISTINCT FROM p.status AND r.b IS NOT DISTINCT FROM t.status
  WHERE p.ahead < 12 GROUP BY t.status
)
SELECT CAST(ahead AS INTEGER) AS months_ahead, CAST(TIMESTAMP '2026-02-01' + to_months(CAST(ahead AS INTEGER)) AS DATE) AS month, status, CAST(share AS DOUBLE) AS expected_share
FROM shares
