-- The members with a loan in the period.
SELECT * FROM members
SEMI JOIN issued_status
  ON issued_member_id = member_id AND issued_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-21'
