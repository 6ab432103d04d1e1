-- The outcome of each requested deletion of a member, book, employee or branch.
WITH asked AS (
    SELECT DISTINCT table_name, row_key FROM delete_requests
    WHERE row_key IS NOT NULL AND table_name IN ('members', 'books', 'employees', 'branch')
),
stored (table_name, row_key) AS (
    SELECT 'members', member_id FROM members
    UNION ALL SELECT 'books', isbn FROM books
    UNION ALL SELECT 'employees', emp_id FROM employees
    UNION ALL SELECT 'branch', branch_id FROM branch
),
children (table_name, row_key) AS (
    SELECT 'members', issued_member_id FROM issued_status
    UNION ALL SELECT 'books', issued_book_isbn FROM issued_status
    UNION ALL SELECT 'books', return_book_isbn FROM return_status
    UNION ALL SELECT 'employees', issued_emp_id FROM issued_status
    UNION ALL SELECT 'branch', branch_id FROM employees
),
uses AS (
    SELECT table_name, row_key, count(children.row_key) AS n
    FROM stored LEFT JOIN children USING (table_name, row_key)
    GROUP BY table_name, row_key
)
SELECT table_name, row_key,
       CASE WHEN n IS NULL THEN 'not_found' WHEN n > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       coalesce(n, 0) AS blocking_rows
FROM asked LEFT JOIN uses USING (table_name, row_key)
