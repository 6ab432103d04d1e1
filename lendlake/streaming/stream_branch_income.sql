-- The loans and rent of each branch and day, once all loans have arrived.
SELECT branch_id, issued_date, count(*) AS loans, sum(rental_price) AS income
FROM issued_status
JOIN books ON isbn = issued_book_isbn
LEFT JOIN employees ON emp_id = issued_emp_id
GROUP BY ALL
