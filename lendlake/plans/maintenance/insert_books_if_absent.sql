-- The first sound row of each delivered ISBN that the catalogue lacks.
WITH sound AS (
    SELECT intake_seq, isbn[:30] AS isbn, book_title[:60] AS book_title, category[:30] AS category,
           rental_price, status[:3] AS status, author[:60] AS author, publisher[:60] AS publisher
    FROM book_intake i
    WHERE rtrim(concat(i.isbn[31:], i.book_title[61:], i.category[31:], i.status[4:], i.author[61:],
                       i.publisher[61:]), ' ') = ''
      AND i.isbn IS NOT NULL
)
SELECT * EXCLUDE (intake_seq)
FROM sound ANTI JOIN books USING (isbn)
QUALIFY intake_seq = min(intake_seq) OVER (PARTITION BY isbn)
