-- The books with an open loan.
WITH open_loans AS (FROM issued_status ANTI JOIN return_status USING (issued_id))
SELECT isbn, book_title, author, category
FROM books SEMI JOIN open_loans ON issued_book_isbn = isbn
