-- The latest usable change of each member, once all changes have arrived.
SELECT member_id, c.member_address[:60] AS member_address, changed_at, change_seq
FROM address_changes c SEMI JOIN members USING (member_id)
WHERE coalesce(length(rtrim(c.member_address, ' ')), 0) <= 60
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_seq DESC) = 1
