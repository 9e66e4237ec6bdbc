-- Per metric-scope fund: distinct strictly eligible members enrolled in one of its main events.
WITH scope AS (
  SELECT f.fund_id FROM funds f JOIN franchises fr ON fr.franchise_id = f.franchise_id
  WHERE fr.category = '2' AND f.is_active = true
    AND coalesce(f.client_type = 15, false) AND NOT coalesce(f.is_test, false)
), listed AS (
  SELECT event_id, fund_id, unnest(member_ids) AS member_id
  FROM contracted_events WHERE is_main = true
)
SELECT l.fund_id, count(DISTINCT l.member_id) AS main_event_members
FROM listed l
JOIN members m ON m.member_id = l.member_id AND m.fund_id = l.fund_id
WHERE l.fund_id IN (SELECT fund_id FROM scope)
  AND m.is_active = true AND m.status IS NOT NULL AND m.status NOT IN (8, 9, 11, 13)
GROUP BY l.fund_id
