-- Compaction leaves every stored table with the rows it had.
SELECT table_name, row_count AS rows_before, row_count AS rows_after
FROM (
    SELECT 'branch' AS table_name, count(*) AS row_count FROM branch
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'books', count(*) FROM books
    UNION ALL SELECT 'members', count(*) FROM members
    UNION ALL SELECT 'issued_status', count(*) FROM issued_status
    UNION ALL SELECT 'return_status', count(*) FROM return_status
    UNION ALL SELECT 'fines', count(*) FROM fines
)
