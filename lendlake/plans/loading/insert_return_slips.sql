-- The returns that the delivered slips add.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'return_slips' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){3}')
)
SELECT f[1] AS return_id, f[2] AS issued_id, NULL::VARCHAR AS return_book_name,
       try_cast(f[3] AS DATE) AS return_date, NULL::VARCHAR AS return_book_isbn
FROM lines
WHERE (f[3] IS NULL OR length(f[3]) = 10 AND try_cast(f[3] AS DATE)::VARCHAR = f[3])
  AND length(f[1]) <= 15
  AND f[1] NOT IN (SELECT return_id FROM return_status)
  AND (f[2] IS NULL OR f[2] IN (SELECT issued_id FROM issued_status))
QUALIFY line_id = min(line_id) OVER (PARTITION BY f[1])
