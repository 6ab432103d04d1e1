-- The unknown ids on loans that equal exactly one key apart from case, spaces and hyphens.
WITH keys (column_name, new_value) AS (
    SELECT 'issued_member_id', member_id FROM members
    UNION ALL SELECT 'issued_book_isbn', isbn FROM books
    UNION ALL SELECT 'issued_emp_id', emp_id FROM employees
),
ids AS (
    SELECT issued_id, name, value AS old_value, translate(lower(value), ' -', '') AS bare
    FROM (UNPIVOT issued_status ON issued_member_id, issued_book_isbn, issued_emp_id)
)
SELECT issued_id, column_name, old_value, new_value
FROM ids JOIN keys ON column_name = name AND translate(lower(new_value), ' -', '') = bare
WHERE bare <> ''
QUALIFY count(*) OVER (PARTITION BY issued_id, column_name) = 1 AND old_value <> new_value
