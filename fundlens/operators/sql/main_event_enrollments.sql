-- Distinct enrolments of members in main events of their own fund.
WITH listed AS (
  SELECT event_id, fund_id, unnest(member_ids) AS member_id
  FROM contracted_events WHERE is_main = true
)
SELECT DISTINCT l.event_id, l.fund_id, l.member_id
FROM listed l
JOIN members m ON m.member_id = l.member_id AND m.fund_id = l.fund_id
