-- The member with one exact id.
SELECT * FROM members WHERE member_id = 'C104'
