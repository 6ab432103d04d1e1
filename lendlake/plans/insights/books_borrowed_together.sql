-- The pairs of books that share two visits or more, with their lift.
WITH entries AS (
    SELECT DISTINCT issued_member_id, issued_date, issued_book_isbn AS isbn
    FROM issued_status
    WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL AND issued_book_isbn IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY isbn) AS visits FROM entries)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS visits_together,
       count(*) * (SELECT count(DISTINCT (issued_member_id, issued_date)) FROM entries)
           / (a.visits * b.visits) AS lift
FROM counted a JOIN counted b USING (issued_member_id, issued_date)
WHERE a.isbn < b.isbn
GROUP BY a.isbn, b.isbn, a.visits, b.visits
HAVING visits_together > 1
