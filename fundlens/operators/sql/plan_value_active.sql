-- Per metric-scope fund: plan value of leniently eligible members; a fund without members counts
-- as one empty member.
WITH scope AS (
  SELECT f.fund_id FROM funds f JOIN franchises fr ON fr.franchise_id = f.franchise_id
  WHERE fr.category = '2' AND f.is_active = true
    AND coalesce(f.client_type = 15, false) AND NOT coalesce(f.is_test, false)
), fp AS (
  SELECT fund_id, p.plan_id AS plan_id, p.plan_value AS plan_value
  FROM (SELECT fund_id, unnest(plans) AS p FROM funds)
), pairs AS (
  SELECT s.fund_id, m.member_id, m.plan_id, m.is_active, m.status
  FROM scope s LEFT JOIN members m ON m.fund_id = s.fund_id
), kept AS (
  SELECT * FROM pairs
  WHERE member_id IS NULL
     OR ((is_active IS NULL OR is_active) AND (status IS NULL OR status NOT IN (8, 9, 11, 13)))
)
SELECT k.fund_id, CAST(sum(fp.plan_value) AS DECIMAL(28, 2)) AS plan_value_total
FROM kept k
LEFT JOIN fp ON fp.fund_id = k.fund_id AND fp.plan_id = k.plan_id
GROUP BY k.fund_id
