-- The members who registered within 180 days from the start date.
SELECT * FROM members
WHERE reg_date - DATE '2021-06-01' BETWEEN 0 AND 180
ORDER BY reg_date
