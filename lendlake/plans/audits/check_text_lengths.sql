-- The values in the feeds that exceed their column's limit, trailing spaces aside.
WITH limits (column_name, max_length) AS (
    VALUES ('isbn', 30), ('book_title', 60), ('category', 30), ('status', 3), ('author', 60),
           ('publisher', 60), ('member_id', 15), ('member_address', 60), ('issued_id', 15),
           ('emp_id', 15)
),
cells (table_name, row_seq, column_name, text) AS (
    SELECT 'book_intake', intake_seq, name, value
    FROM (UNPIVOT book_intake ON isbn, book_title, category, status, author, publisher)
    UNION
    SELECT 'address_changes', change_seq, name, value
    FROM (UNPIVOT address_changes ON member_id, member_address)
    UNION
    SELECT 'issue_requests', request_seq, name, value
    FROM (UNPIVOT issue_requests ON issued_id, member_id, isbn, emp_id)
)
SELECT table_name, row_seq, column_name, max_length,
       length(rtrim(text, ' '))::INTEGER AS actual_length
FROM cells JOIN limits USING (column_name)
WHERE actual_length > max_length
