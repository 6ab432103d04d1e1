-- The first sound tuple of each member in the delivered insert scripts.
WITH lines AS (
    SELECT line_id,
           [CASE WHEN t <> 'NULL' THEN replace(t[2:-2], $$''$$, $$'$$) END
            FOR t IN regexp_extract_all(line, $$NULL|'(?:[^']|'')*'$$)] AS f
    FROM import_lines
    WHERE file_kind = 'member_values' AND line_no <> 1
      AND regexp_full_match(line, $$\(((NULL|'([^']|'')*'), *){3}(NULL|'([^']|'')*')\)[,;] *$$)
)
SELECT line_id, f[1][:15] AS member_id, f[2][:60] AS member_name, f[3][:60] AS member_address,
       try_cast(f[4] AS DATE) AS reg_date
FROM lines
WHERE length(rtrim(f[1], ' ')) <= 15
  AND coalesce(length(rtrim(f[2], ' ')), 0) <= 60
  AND coalesce(length(rtrim(f[3], ' ')), 0) <= 60
  AND (f[4] IS NULL OR length(f[4]) = 10 AND try_cast(f[4] AS DATE)::VARCHAR = f[4])
QUALIFY line_id = min(line_id) OVER (PARTITION BY member_id)
