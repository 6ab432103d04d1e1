-- The null and repeated keys among stored and pending books and loans.
WITH proposed (table_name, row_key) AS (
    SELECT 'books', isbn FROM books
    UNION ALL SELECT 'books', isbn FROM book_intake
    UNION ALL SELECT 'issued_status', issued_id FROM issued_status
    UNION ALL SELECT 'issued_status', issued_id FROM (SELECT DISTINCT * FROM issue_requests)
)
SELECT table_name, row_key, if(row_key IS NULL, 'null_key', 'duplicate_key') AS rule,
       count(*) AS row_count
FROM proposed
GROUP BY table_name, row_key
HAVING row_key IS NULL OR row_count > 1
