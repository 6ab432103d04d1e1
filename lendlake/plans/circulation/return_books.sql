-- The books whose open loans the delivered slips close, with their new flag.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'return_slips' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){3}')
),
slips AS (
    SELECT f[2] AS closed_id
    FROM lines
    WHERE (f[3] IS NULL OR length(f[3]) = 10 AND try_cast(f[3] AS DATE)::VARCHAR = f[3])
      AND length(f[1]) <= 15
      AND f[1] NOT IN (SELECT return_id FROM return_status)
      AND (f[2] IS NULL OR f[2] IN (SELECT issued_id FROM issued_status))
    QUALIFY line_id = min(line_id) OVER (PARTITION BY f[1])
)
SELECT isbn, count(closed_id) AS loans_closed, count(*) - loans_closed AS open_loans,
       if(open_loans = 0, 'yes', status) AS status
FROM issued_status
ANTI JOIN return_status USING (issued_id)
JOIN books ON isbn = issued_book_isbn
LEFT JOIN (SELECT DISTINCT closed_id FROM slips) ON closed_id = issued_id
GROUP BY isbn, books.status
HAVING loans_closed > 0
