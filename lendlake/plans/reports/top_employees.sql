-- The three employees with the most rent among those with two loans or more.
SELECT emp_id, count(*) AS books_issued, sum(rental_price) AS total_revenue
FROM issued_status
JOIN employees ON emp_id = issued_emp_id
JOIN books ON isbn = issued_book_isbn
GROUP BY emp_id
HAVING books_issued >= 2
ORDER BY total_revenue DESC NULLS FIRST, emp_id
LIMIT 3
