-- Every row of the six exchanged tables as a CSV record.
WITH records (table_name, fields) AS (
    SELECT 'branch', [branch_id, manager_id, branch_address, contact_no] FROM branch
    UNION ALL
    SELECT 'employees',
           [emp_id, emp_name, position, try_cast(salary::VARCHAR AS DECIMAL(38, 2))::VARCHAR,
            branch_id]
    FROM employees
    UNION ALL
    SELECT 'books',
           [isbn, book_title, category, try_cast(rental_price::VARCHAR AS DECIMAL(38, 2))::VARCHAR,
            status, author, publisher]
    FROM books
    UNION ALL
    SELECT 'members', [member_id, member_name, member_address, reg_date::VARCHAR] FROM members
    UNION ALL
    SELECT 'issued_status',
           [issued_id, issued_member_id, issued_book_name, issued_date::VARCHAR, issued_book_isbn,
            issued_emp_id]
    FROM issued_status
    UNION ALL
    SELECT 'return_status',
           [return_id, issued_id, return_book_name, return_date::VARCHAR, return_book_isbn]
    FROM return_status
)
SELECT table_name, fields[1] AS row_key,
       array_to_string([coalesce('"' || replace(f, '"', '""') || '"', 'NULL') FOR f IN fields], ',')
           AS line
FROM records
