-- Per fund with a priced member: plan value of leniently eligible members, ineligible ones adding 0.
WITH fp AS (
  SELECT fund_id, p.plan_id AS plan_id, p.plan_value AS plan_value
  FROM (SELECT fund_id, unnest(plans) AS p FROM funds)
)
SELECT m.fund_id,
       CAST(round(sum(CASE WHEN (m.is_active IS NULL OR m.is_active)
                            AND (m.status IS NULL OR m.status NOT IN (8, 9, 11, 13))
                           THEN fp.plan_value ELSE 0 END), 2) AS DECIMAL(28, 2)) AS plan_value_total
FROM members m
JOIN fp ON fp.fund_id = m.fund_id AND fp.plan_id = m.plan_id
GROUP BY m.fund_id
