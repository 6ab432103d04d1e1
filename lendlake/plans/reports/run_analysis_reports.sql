-- The number of rows in each of the ten analysis reports.
WITH lent AS (FROM issued_status JOIN books ON isbn = issued_book_isbn),
still_out AS (FROM lent ANTI JOIN return_status USING (issued_id)),
by_staff AS (FROM lent JOIN employees ON emp_id = issued_emp_id)
SELECT 'books_in_category' AS report, count(*) AS row_count FROM books WHERE category = 'History'
UNION ALL
SELECT 'income_by_category', count(*) FROM (SELECT DISTINCT category FROM lent)
UNION ALL
SELECT 'members_registered', count(*) FROM members
WHERE reg_date BETWEEN DATE '2021-06-01' AND DATE '2021-11-28'
UNION ALL
SELECT 'employee_managers', count(*) FROM employees JOIN branch USING (branch_id)
WHERE manager_id IN (SELECT emp_id FROM employees)
UNION ALL
SELECT 'expensive_books', count(*) FROM books WHERE rental_price > 5.5 OR isnan(rental_price)
UNION ALL
SELECT 'unreturned_books', count(DISTINCT isbn) FROM still_out
UNION ALL
SELECT 'overdue_loans', count(*) FROM still_out JOIN members ON member_id = issued_member_id
WHERE DATE '2024-06-01' - issued_date > 60
UNION ALL
SELECT 'branch_performance', count(DISTINCT branch_id) FROM by_staff JOIN branch USING (branch_id)
UNION ALL
SELECT 'active_members', count(DISTINCT member_id)
FROM issued_status JOIN members ON member_id = issued_member_id
WHERE issued_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-21'
UNION ALL
SELECT 'top_employees', least(count(*), 3)
FROM (SELECT emp_id FROM by_staff GROUP BY emp_id HAVING count(*) >= 2)
