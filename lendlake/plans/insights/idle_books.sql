-- The books without a loan in the last 180 days or since.
SELECT isbn, book_title, category, count(issued_id) AS loans, max(issued_date) AS last_issued_date
FROM books LEFT JOIN issued_status ON issued_book_isbn = isbn
GROUP BY ALL
HAVING last_issued_date IS NULL OR last_issued_date < DATE '2023-12-04'
