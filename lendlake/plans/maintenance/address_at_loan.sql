-- Each loan of a known member with the address in force at the end of its day.
SELECT issued_id, m.member_id,
       if(change_seq IS NULL, m.member_address, c.member_address[:60]) AS member_address, change_seq
FROM issued_status
JOIN members m ON m.member_id = issued_member_id
LEFT JOIN (FROM address_changes WHERE coalesce(length(rtrim(member_address, ' ')), 0) <= 60) c
  ON c.member_id = m.member_id AND changed_at::DATE <= issued_date
QUALIFY row_number() OVER (PARTITION BY issued_id ORDER BY changed_at DESC, change_seq DESC) = 1
