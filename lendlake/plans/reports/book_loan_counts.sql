-- The number of loans of each lent book.
WITH counts AS (
    SELECT issued_book_isbn AS isbn, count(*) AS book_count FROM issued_status GROUP BY 1
)
SELECT isbn, book_title, book_count
FROM books JOIN counts USING (isbn)
ORDER BY book_count DESC
