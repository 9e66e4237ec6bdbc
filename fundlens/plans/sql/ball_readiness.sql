-- Profile funds whose ball falls within 90 days from 2026-03-15, with fill ratio and balance.
SELECT p.fund_id, p.ball_at, p.member_target, p.main_event_members,
       CASE WHEN coalesce(p.member_target, 0) <> 0
            THEN CAST(p.main_event_members AS DOUBLE) / CAST(p.member_target AS DOUBLE) END AS fill_ratio,
       b.projected_balance
FROM (/*include:fund_profile*/) AS p
LEFT JOIN (/*include:fund_balance*/) AS b ON b.fund_id = p.fund_id
WHERE p.ball_at >= TIMESTAMP '2026-03-15 00:00:00' AND p.ball_at < TIMESTAMP '2026-03-15 00:00:00' + INTERVAL 90 DAY
