-- The new loans, once all lines have arrived.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'issued_status' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){6}')
),
typed AS (
    SELECT line_id, f[1][:15] AS issued_id, f[2][:15] AS issued_member_id,
           f[3][:60] AS issued_book_name, try_cast(f[4] AS DATE) AS issued_date,
           f[5][:30] AS issued_book_isbn, f[6][:15] AS issued_emp_id
    FROM lines
    WHERE (f[4] IS NULL OR length(f[4]) = 10 AND try_cast(f[4] AS DATE)::VARCHAR = f[4])
      AND rtrim(concat(f[1][16:], f[2][16:], f[3][61:], f[5][31:], f[6][16:]), ' ') = ''
      AND f[1] IS NOT NULL
)
SELECT * EXCLUDE (line_id)
FROM typed ANTI JOIN issued_status USING (issued_id)
WHERE (issued_member_id IS NULL OR issued_member_id IN (SELECT member_id FROM members))
  AND (issued_book_isbn IS NULL OR issued_book_isbn IN (SELECT isbn FROM books))
  AND (issued_emp_id IS NULL OR issued_emp_id IN (SELECT emp_id FROM employees))
QUALIFY line_id = min(line_id) OVER (PARTITION BY issued_id)
