-- The combinations of member, book and day that stand on several loans.
SELECT issued_member_id AS member_id, issued_book_isbn AS isbn, issued_date,
       count(*) AS loans, min(issued_id) AS first_issued_id,
       count(*) FILTER (NOT EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id))
           AS open_loans
FROM issued_status l
WHERE issued_member_id IS NOT NULL AND issued_book_isbn IS NOT NULL AND issued_date IS NOT NULL
GROUP BY issued_member_id, issued_book_isbn, issued_date
HAVING loans > 1
