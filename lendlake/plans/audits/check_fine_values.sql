-- The required values given as NULL, and the oversized amounts, on delivered fine slips.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t NOT IN ('NULL', '"NULL"') THEN replace(t[2:-2], '""', '"') END
            FOR t IN regexp_extract_all(line, 'NULL|"(?:[^"]|"")*"')] AS f
    FROM import_lines
    WHERE file_kind = 'fine_slips' AND line_no <> 1
      AND regexp_full_match(line || ',', '((NULL|"([^"]|"")*"),){2,4}')
)
SELECT line_id, 'issued_id' AS column_name, 'not_null' AS rule, NULL AS bad_value
FROM lines WHERE f[1] IS NULL
UNION ALL
SELECT line_id, 'fine_amount', 'not_null', NULL FROM lines WHERE f[2] IS NULL
UNION ALL
SELECT line_id, 'fine_date', 'not_null', NULL FROM lines WHERE f[3] IS NULL AND len(f) >= 3
UNION ALL
SELECT line_id, 'fine_amount', 'numeric_range', f[2] FROM lines
WHERE regexp_full_match(f[2], '-?0*([1-9][0-9]{4,}(\.[0-9]+)?|9999\.99[5-9][0-9]*)')
