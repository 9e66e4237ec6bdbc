-- Per member: bills issued and settled, amount paid, last settlement.
SELECT m.member_id, m.fund_id,
       count(b.bill_id) AS bills,
       count(b.settled_at) AS settled_bills,
       CAST(coalesce(sum(CASE WHEN b.settled_at IS NOT NULL THEN b.paid_amount END), 0) AS DECIMAL(28, 2)) AS paid_total,
       max(b.settled_at) AS last_settled_at
FROM members m
LEFT JOIN bills b ON b.member_id = m.member_id
GROUP BY m.member_id, m.fund_id
