-- Each expensive book with all its loans, and its borrowers among the members active in March.
SELECT isbn, book_title, rental_price,
       count(issued_id) AS book_count,
       count(DISTINCT active.member_id) AS active_borrowers
FROM books
LEFT JOIN issued_status ON issued_book_isbn = isbn
LEFT JOIN (
    SELECT member_id FROM members
    WHERE member_id IN (
        SELECT issued_member_id FROM issued_status
        WHERE issued_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-21'
    )
) AS active ON active.member_id = issued_member_id
WHERE rental_price > 5.5 OR isnan(rental_price)
GROUP BY isbn, book_title, rental_price
