-- Per metric-scope fund: main-event headcount over member target.
WITH scope AS (
  SELECT f.* FROM funds f JOIN franchises fr ON fr.franchise_id = f.franchise_id
  WHERE fr.category = '2' AND f.is_active = true
    AND coalesce(f.client_type = 15, false) AND NOT coalesce(f.is_test, false)
), hc AS (/*include:main_event_headcount*/)
SELECT s.fund_id, coalesce(hc.main_event_members, 0) AS main_event_members,
       CAST(CASE WHEN s.replanned_members IS NULL OR s.replanned_members = 0 THEN s.planned_members
                 ELSE s.replanned_members END AS INTEGER) AS member_target,
       CASE WHEN coalesce(CASE WHEN s.replanned_members IS NULL OR s.replanned_members = 0 THEN s.planned_members
                               ELSE s.replanned_members END, 0) <> 0
            THEN CAST(coalesce(hc.main_event_members, 0) AS DOUBLE)
                 / CAST(CASE WHEN s.replanned_members IS NULL OR s.replanned_members = 0 THEN s.planned_members
                             ELSE s.replanned_members END AS DOUBLE) END AS enrollment_rate
FROM scope s LEFT JOIN hc ON hc.fund_id = s.fund_id
