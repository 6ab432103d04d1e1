-- For each loan, the loans of its ISBN from earlier days that were still out.
WITH loans AS (
    SELECT issued_id, issued_book_isbn AS isbn, issued_date, min(return_date) AS back
    FROM issued_status LEFT JOIN return_status USING (issued_id)
    WHERE issued_book_isbn IS NOT NULL AND issued_date IS NOT NULL
    GROUP BY ALL
    HAVING count(return_id) = 0 OR back >= issued_date
),
crowded AS (
    SELECT d.isbn, d.issued_date, count(*) AS already_out
    FROM (SELECT DISTINCT isbn, issued_date FROM loans) d
    JOIN loans earlier
      ON earlier.isbn = d.isbn AND earlier.issued_date < d.issued_date
     AND coalesce(earlier.back, DATE 'infinity') > d.issued_date
    GROUP BY ALL
)
SELECT issued_id, isbn, issued_date, already_out FROM loans JOIN crowded USING (isbn, issued_date)
