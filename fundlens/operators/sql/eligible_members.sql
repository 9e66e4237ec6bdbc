-- Lenient (plan value) and strict (headcount) eligibility of each member.
SELECT member_id, fund_id,
       (is_active IS NULL OR is_active) AND (status IS NULL OR status NOT IN (8, 9, 11, 13)) AS lenient,
       coalesce(is_active, false) AND status IS NOT NULL AND status NOT IN (8, 9, 11, 13) AS strict
FROM members
