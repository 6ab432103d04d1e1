-- The fines that the delivered slips add, numbered on from the highest stored id.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'fine_slips' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){2,4}')
),
slips AS (
    SELECT line_id, f[1] AS issued_id, f[2] AS amount,
           if(len(f) < 3, '2024-06-01', f[3]) AS day, if(len(f) < 4, 'false', f[4]) AS paid
    FROM lines
)
SELECT line_id,
       (SELECT coalesce(max(fine_id), 0) FROM fines)
           + row_number() OVER (ORDER BY line_id) AS fine_id,
       issued_id, try_cast(day AS DATE) AS fine_date,
       try_cast(amount AS DECIMAL(6, 2)) AS fine_amount, paid = 'true' AS is_paid
FROM slips SEMI JOIN issued_status USING (issued_id)
WHERE regexp_full_match(amount, '-?0*[0-9]{1,4}(\.[0-9]+)?')
  AND NOT regexp_matches(amount, '9999\.99[5-9]')
  AND length(day) = 10 AND try_cast(day AS DATE)::VARCHAR = day
  AND (paid IS NULL OR paid IN ('true', 'false'))
