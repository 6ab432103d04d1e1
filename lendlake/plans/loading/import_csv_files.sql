-- The outcome of every delivered line of the six exchanged tables.
WITH kinds (file_kind, limits, number_at, date_at) AS (
    VALUES ('branch', [15, 15, 30, 30], NULL, NULL),
           ('employees', [15, 30, 30, NULL, 15], 4, NULL),
           ('books', [30, 60, 30, NULL, 3, 60, 60], 4, NULL),
           ('members', [15, 60, 60, NULL], NULL, 4),
           ('issued_status', [15, 15, 60, NULL, 30, 15], NULL, 4),
           ('return_status', [15, 15, 60, NULL, 30], NULL, 4)
),
stored (file_kind, row_key) AS (
    SELECT 'branch', branch_id FROM branch
    UNION ALL SELECT 'employees', emp_id FROM employees
    UNION ALL SELECT 'books', isbn FROM books
    UNION ALL SELECT 'members', member_id FROM members
    UNION ALL SELECT 'issued_status', issued_id FROM issued_status
    UNION ALL SELECT 'return_status', return_id FROM return_status
),
lines AS (
    SELECT *,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS given
    FROM import_lines JOIN kinds USING (file_kind)
    WHERE line_no <> 1
),
checked AS (
    SELECT line_id, file_kind,
           [left(given[i], limits[i]) FOR i IN generate_series(1, len(limits))] AS f,
           CASE
               WHEN NOT regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),)+')
                    OR len(given) <> len(limits) THEN 'malformed'
               WHEN NOT regexp_full_match(given[number_at], '-?[0-9]+(\.[0-9]+)?')
                    OR length(given[date_at]) <> 10
                    OR try_cast(given[date_at] AS DATE)::VARCHAR IS DISTINCT FROM given[date_at]
                   THEN 'bad_value'
               WHEN list_bool_or([length(rtrim(given[i], ' ')) > limits[i]
                                  FOR i IN generate_series(1, len(limits))]) THEN 'too_long'
               WHEN given[1] IS NULL THEN 'null_key'
           END AS fault
    FROM lines
),
keyed AS (
    SELECT line_id, checked.file_kind, f,
           coalesce(fault, CASE
               WHEN row_key IS NOT NULL
                    OR line_id > min(line_id) OVER (PARTITION BY checked.file_kind, f[1], fault)
                   THEN 'duplicate_key'
           END) AS fault
    FROM checked LEFT JOIN stored ON stored.file_kind = checked.file_kind AND row_key = f[1]
),
sound AS (FROM keyed WHERE fault IS NULL),
first_wave AS (FROM sound WHERE file_kind IN ('branch', 'books', 'members')),
parents AS (FROM stored UNION ALL SELECT file_kind, f[1] FROM first_wave),
staff AS (
    FROM sound
    WHERE file_kind = 'employees'
      AND (f[5] IS NULL OR f[5] IN (SELECT row_key FROM parents WHERE file_kind = 'branch'))
),
loans AS (
    FROM sound
    WHERE file_kind = 'issued_status'
      AND (f[2] IS NULL OR f[2] IN (SELECT row_key FROM parents WHERE file_kind = 'members'))
      AND (f[5] IS NULL OR f[5] IN (SELECT row_key FROM parents WHERE file_kind = 'books'))
      AND (f[6] IS NULL OR f[6] IN (SELECT emp_id FROM employees UNION SELECT f[1] FROM staff))
),
new_returns AS (
    FROM sound
    WHERE file_kind = 'return_status'
      AND (f[2] IS NULL
           OR f[2] IN (SELECT issued_id FROM issued_status UNION SELECT f[1] FROM loans))
      AND (f[5] IS NULL OR f[5] IN (SELECT row_key FROM parents WHERE file_kind = 'books'))
),
loaded AS (FROM first_wave UNION ALL FROM staff UNION ALL FROM loans UNION ALL FROM new_returns)
SELECT line_id, file_kind AS table_name,
       coalesce(fault, if(line_id IN (SELECT line_id FROM loaded), 'loaded', 'orphan')) AS outcome
FROM keyed
