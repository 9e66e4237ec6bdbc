-- Per fund and plan: leniently eligible members choosing it and their plan value.
WITH fp AS (
  SELECT fund_id, p.plan_id AS plan_id, p.plan_value AS plan_value
  FROM (SELECT fund_id, unnest(plans) AS p FROM funds)
)
SELECT m.fund_id, m.plan_id, count(DISTINCT m.member_id) AS members, max(fp.plan_value) AS plan_value,
       CAST(sum(fp.plan_value) AS DECIMAL(28, 2)) AS value_total
FROM members m
JOIN fp ON fp.fund_id = m.fund_id AND fp.plan_id = m.plan_id
WHERE (m.is_active IS NULL OR m.is_active) AND (m.status IS NULL OR m.status NOT IN (8, 9, 11, 13))
GROUP BY m.fund_id, m.plan_id
