-- The rows, nulls and distinct values of every column of the six exchanged tables.
WITH figures (table_name, name, value) AS (
    SELECT 'branch', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM branch
    ) ON *)
    UNION ALL
    SELECT 'employees', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM employees
    ) ON *)
    UNION ALL
    SELECT 'books', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM books
    ) ON *)
    UNION ALL
    SELECT 'members', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM members
    ) ON *)
    UNION ALL
    SELECT 'issued_status', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM issued_status
    ) ON *)
    UNION ALL
    SELECT 'return_status', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM return_status
    ) ON *)
)
SELECT table_name, name AS column_name, value[1] AS row_count,
       value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM figures
