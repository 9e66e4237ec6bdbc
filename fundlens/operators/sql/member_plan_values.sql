-- Members priced by their fund's entry for their plan.
WITH fp AS (
  SELECT fund_id, p.plan_id AS plan_id, p.plan_value AS plan_value
  FROM (SELECT fund_id, unnest(plans) AS p FROM funds)
)
SELECT m.member_id, m.fund_id, m.plan_id, fp.plan_value
FROM members m
JOIN fp ON fp.fund_id = m.fund_id AND fp.plan_id = m.plan_id
