-- The books whose flag disagrees with their open loans.
WITH still_out AS (FROM issued_status ANTI JOIN return_status USING (issued_id))
SELECT isbn, status, count(issued_id) AS open_loans,
       if(open_loans > 0, 'no', 'yes') AS expected_status
FROM books LEFT JOIN still_out ON issued_book_isbn = isbn
GROUP BY isbn, status
HAVING status IS DISTINCT FROM expected_status
