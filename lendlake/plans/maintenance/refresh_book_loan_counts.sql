-- Each lent book's count before and after the recent loans are merged in.
SELECT isbn, book_title,
       count(*) FILTER (issued_date IS NULL OR issued_date < DATE '2024-05-01') AS count_before,
       count(*) AS book_count,
       CASE
           WHEN count_before = 0 THEN 'inserted'
           WHEN book_count > count_before THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY isbn, book_title
