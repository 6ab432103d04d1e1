-- The rows read, loaded and quarantined when parents load before their children.
WITH staff AS (
    FROM employees WHERE branch_id IS NULL OR branch_id IN (SELECT branch_id FROM branch)
),
loans AS (
    FROM issued_status
    WHERE (issued_member_id IS NULL OR issued_member_id IN (SELECT member_id FROM members))
      AND (issued_book_isbn IS NULL OR issued_book_isbn IN (SELECT isbn FROM books))
      AND (issued_emp_id IS NULL OR issued_emp_id IN (SELECT emp_id FROM staff))
),
kept_returns AS (
    FROM return_status
    WHERE (issued_id IS NULL OR issued_id IN (SELECT issued_id FROM loans))
      AND (return_book_isbn IS NULL OR return_book_isbn IN (SELECT isbn FROM books))
),
kept_fines AS (FROM fines WHERE issued_id IS NULL OR issued_id IN (SELECT issued_id FROM loans)),
counts (table_name, rows_read, rows_loaded) AS (
    VALUES ('branch', (SELECT count(*) FROM branch), (SELECT count(*) FROM branch)),
           ('employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM staff)),
           ('books', (SELECT count(*) FROM books), (SELECT count(*) FROM books)),
           ('members', (SELECT count(*) FROM members), (SELECT count(*) FROM members)),
           ('issued_status', (SELECT count(*) FROM issued_status), (SELECT count(*) FROM loans)),
           ('return_status', (SELECT count(*) FROM return_status),
            (SELECT count(*) FROM kept_returns)),
           ('fines', (SELECT count(*) FROM fines), (SELECT count(*) FROM kept_fines))
)
SELECT *, rows_read - rows_loaded AS rows_quarantined FROM counts
