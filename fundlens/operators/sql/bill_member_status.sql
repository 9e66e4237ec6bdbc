-- Each bill with the latest entry of its member's history at or before its due date.
SELECT b.bill_id, b.fund_id, b.member_id, b.original_due_at, e.entry.status AS status_at_due, e.entry.changed_at AS status_since
FROM bills b LEFT JOIN LATERAL (
  SELECT arg_max({'status': c.status, 'changed_at': c.changed_at}, (c.changed_at, c.change_id)) AS entry
  FROM member_status_changes c WHERE c.member_id = b.member_id AND c.changed_at <= b.original_due_at
) e ON true
