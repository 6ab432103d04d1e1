-- Every member's loans, open and overdue loans, rent and unpaid fines.
WITH loans AS (
    SELECT issued_id, issued_member_id AS member_id, issued_date, rental_price,
           NOT EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id) AS is_open,
           (SELECT sum(fine_amount) FROM fines f WHERE f.issued_id = l.issued_id AND NOT is_paid)
               AS unpaid
    FROM issued_status l LEFT JOIN books ON isbn = issued_book_isbn
)
SELECT member_id,
       count(issued_id) AS loans,
       count(*) FILTER (is_open) AS open_loans,
       count(*) FILTER (is_open AND DATE '2024-06-01' - issued_date > 60) AS overdue_loans,
       coalesce(sum(rental_price), 0) AS rent_total,
       coalesce(sum(unpaid), 0)::DECIMAL(18, 2) AS unpaid_fines,
       max(issued_date) AS last_loan_date
FROM members LEFT JOIN loans USING (member_id)
GROUP BY member_id
