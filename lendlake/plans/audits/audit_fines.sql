-- One row per fine and problem.
WITH checked AS (
    SELECT fine_id, f.issued_id, [
        CASE WHEN l.issued_id IS NULL THEN 'no_loan' END,
        CASE WHEN l.issued_id IS NOT NULL AND row_number() OVER in_order > 1 THEN 'repeat' END,
        CASE WHEN fine_date - issued_date <= 60 THEN 'not_overdue' END,
        CASE WHEN EXISTS (
            FROM return_status r WHERE r.issued_id = l.issued_id AND return_date < fine_date
        ) THEN 'after_return' END,
        CASE WHEN fine_amount <> fine_date - issued_date - 30 THEN 'other_amount' END
    ] AS problems
    FROM fines f LEFT JOIN issued_status l ON l.issued_id = f.issued_id
    WINDOW in_order AS (PARTITION BY f.issued_id ORDER BY fine_date, fine_id)
)
SELECT * FROM (SELECT fine_id, issued_id, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
