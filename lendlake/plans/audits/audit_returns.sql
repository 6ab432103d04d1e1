-- One row per return and problem.
WITH checked AS (
    SELECT return_id, r.issued_id, [
        CASE WHEN l.issued_id IS NULL THEN 'no_loan' END,
        CASE WHEN return_date IS NULL THEN 'no_date' END,
        CASE WHEN return_date < issued_date THEN 'before_issue' END,
        CASE WHEN return_book_isbn <> issued_book_isbn THEN 'other_book' END,
        CASE WHEN l.issued_id IS NOT NULL AND row_number() OVER in_order > 1 THEN 'repeat' END
    ] AS problems
    FROM return_status r LEFT JOIN issued_status l ON l.issued_id = r.issued_id
    WINDOW in_order AS (PARTITION BY r.issued_id ORDER BY return_date NULLS LAST, return_id)
)
SELECT * FROM (SELECT return_id, issued_id, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
