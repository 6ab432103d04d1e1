-- Each branch's entries, one per return or open loan, and the rent of the returned ones.
SELECT branch_id,
       count(*) AS books_issued,
       count(return_id) AS books_returned,
       count(*) - count(return_id) AS books_not_returned,
       sum(rental_price) FILTER (return_id IS NOT NULL) AS revenue
FROM issued_status
JOIN employees ON emp_id = issued_emp_id
JOIN branch USING (branch_id)
JOIN books ON isbn = issued_book_isbn
LEFT JOIN return_status USING (issued_id)
GROUP BY branch_id
ORDER BY branch_id
