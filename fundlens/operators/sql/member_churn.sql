-- Per fund and month: members joined and left, from who is present at each month's start.
WITH entries AS (
  SELECT m.fund_id, c.* FROM member_status_changes c JOIN members m ON m.member_id = c.member_id WHERE m.fund_id IS NOT NULL
), months AS (
  SELECT fund_id, unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS start
  FROM entries GROUP BY fund_id
), states AS (
  SELECT o.fund_id, o.start, e.member_id,
         arg_max(coalesce(e.status NOT IN (8, 9, 11, 13), true), (e.changed_at, e.change_id)) FILTER (WHERE e.changed_at < o.start) AS before,
         arg_max(coalesce(e.status NOT IN (8, 9, 11, 13), true), (e.changed_at, e.change_id)) AS after
  FROM months o JOIN entries e ON e.fund_id = o.fund_id AND e.changed_at < o.start + INTERVAL 1 MONTH
  GROUP BY ALL
), counted AS (
  SELECT o.fund_id, CAST(o.start AS DATE) AS month, count(*) FILTER (WHERE s.before) AS opening_members,
         count(*) FILTER (WHERE s.after AND NOT coalesce(s.before, false)) AS joined_members,
         count(*) FILTER (WHERE NOT s.after AND s.before) AS left_members,
         count(*) FILTER (WHERE s.after) AS closing_members
  FROM months o JOIN states s ON s.fund_id = o.fund_id AND s.start = o.start GROUP BY ALL
)
SELECT *, CAST(left_members AS DOUBLE) / nullif(opening_members, 0) AS churn_rate FROM counted
