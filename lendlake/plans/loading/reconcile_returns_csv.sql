-- How each delivered return compares with the stored one, and the state of its loan.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'return_status' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){5}')
),
delivered AS (
    SELECT f FROM lines
    WHERE f[1] IS NOT NULL
      AND (f[4] IS NULL OR length(f[4]) = 10 AND try_cast(f[4] AS DATE)::VARCHAR = f[4])
    QUALIFY line_id = min(line_id) OVER (PARTITION BY f[1])
),
compared AS (
    SELECT f, return_id IS NULL AS is_new,
           concat_ws(',',
               CASE WHEN f[2] IS DISTINCT FROM issued_id THEN 'issued_id' END,
               CASE WHEN f[3] IS DISTINCT FROM return_book_name THEN 'return_book_name' END,
               CASE WHEN f[4] IS DISTINCT FROM return_date::VARCHAR THEN 'return_date' END,
               CASE WHEN f[5] IS DISTINCT FROM return_book_isbn THEN 'return_book_isbn' END
           ) AS changes
    FROM delivered LEFT JOIN return_status ON return_id = f[1]
)
SELECT f[1] AS return_id,
       CASE WHEN is_new THEN 'new' WHEN changes = '' THEN 'same' ELSE 'changed' END AS state,
       CASE WHEN NOT is_new THEN nullif(changes, '') END AS changed_columns,
       CASE
           WHEN f[2] IS NULL OR f[2] NOT IN (SELECT issued_id FROM issued_status) THEN 'unknown'
           WHEN f[2] IN (SELECT issued_id FROM return_status) THEN 'closed'
           ELSE 'open'
       END AS loan_state
FROM compared
