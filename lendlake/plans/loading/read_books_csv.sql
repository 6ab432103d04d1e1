-- The readable lines of the delivered catalogue files, typed.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'books' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){7}')
)
SELECT line_id, f[1] AS isbn, f[2] AS book_title, f[3] AS category,
       try_cast(f[4] AS DOUBLE) AS rental_price, f[5] AS status, f[6] AS author, f[7] AS publisher
FROM lines
WHERE f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
