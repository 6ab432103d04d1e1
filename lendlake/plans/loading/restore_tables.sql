-- A restore changes nothing, so these are the stored rows in common columns.
SELECT 'fines' AS table_name, fine_id::VARCHAR AS row_key, [issued_id] AS text_values,
       fine_date AS date_value, NULL::DOUBLE AS number_value, fine_amount, is_paid
FROM fines
UNION ALL
SELECT 'branch', branch_id, [manager_id, branch_address, contact_no], NULL, NULL, NULL, NULL
FROM branch
UNION ALL
SELECT 'employees', emp_id, [emp_name, position, branch_id], NULL, salary, NULL, NULL
FROM employees
UNION ALL
SELECT 'books', isbn, [book_title, category, status, author, publisher], NULL, rental_price,
       NULL, NULL
FROM books
UNION ALL
SELECT 'members', member_id, [member_name, member_address], reg_date, NULL, NULL, NULL
FROM members
UNION ALL
SELECT 'issued_status', issued_id,
       [issued_member_id, issued_book_name, issued_book_isbn, issued_emp_id], issued_date,
       NULL, NULL, NULL
FROM issued_status
UNION ALL
SELECT 'return_status', return_id, [issued_id, return_book_name, return_book_isbn], return_date,
       NULL, NULL, NULL
FROM return_status
