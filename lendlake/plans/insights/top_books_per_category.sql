-- The three most borrowed books of each category in each month.
WITH monthly AS (
    SELECT category, strftime(issued_date, '%Y-%m') AS issue_month, isbn, book_title,
           count(*) AS loans
    FROM issued_status JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL
    GROUP BY ALL
)
SELECT category, issue_month,
       row_number() OVER (PARTITION BY category, issue_month ORDER BY loans DESC, isbn)::INTEGER
           AS place,
       isbn, book_title, loans
FROM monthly
QUALIFY place <= 3
