-- The values of the seven foreign keys that name no parent row.
WITH unmatched (table_name, column_name, row_key, bad_value) AS (
    SELECT 'employees', 'branch_id', emp_id, branch_id
    FROM employees ANTI JOIN branch USING (branch_id)
    UNION ALL
    SELECT 'issued_status', 'issued_member_id', issued_id, issued_member_id
    FROM issued_status ANTI JOIN members ON member_id = issued_member_id
    UNION ALL
    SELECT 'issued_status', 'issued_book_isbn', issued_id, issued_book_isbn
    FROM issued_status ANTI JOIN books ON isbn = issued_book_isbn
    UNION ALL
    SELECT 'issued_status', 'issued_emp_id', issued_id, issued_emp_id
    FROM issued_status ANTI JOIN employees ON emp_id = issued_emp_id
    UNION ALL
    SELECT 'return_status', 'issued_id', return_id, issued_id
    FROM return_status ANTI JOIN issued_status USING (issued_id)
    UNION ALL
    SELECT 'return_status', 'return_book_isbn', return_id, return_book_isbn
    FROM return_status ANTI JOIN books ON isbn = return_book_isbn
    UNION ALL
    SELECT 'fines', 'issued_id', fine_id::VARCHAR, issued_id
    FROM fines ANTI JOIN issued_status USING (issued_id)
)
SELECT * FROM unmatched WHERE bad_value IS NOT NULL
