-- The flags and categories that differ from their usual spelling only in case or spacing.
WITH spellings AS (
    SELECT category, regexp_replace(trim(lower(category), ' '), ' +', ' ', 'g') AS name,
           count(*) AS uses
    FROM books
    GROUP BY category
),
usual AS (
    SELECT category,
           first_value(category) OVER (PARTITION BY name ORDER BY uses DESC, category) AS new_value
    FROM spellings
    WHERE name <> ''
)
SELECT isbn, 'category' AS column_name, category AS old_value, new_value
FROM books JOIN usual USING (category)
WHERE category <> new_value
UNION ALL
SELECT isbn, 'status', status, trim(lower(status), ' ') AS flag
FROM books
WHERE flag IN ('yes', 'no') AND status <> flag
