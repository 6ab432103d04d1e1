-- The catalogue after the last sound row of each delivered ISBN is merged in.
WITH winners AS (
    SELECT isbn[:30] AS isbn, book_title[:60] AS book_title, category[:30] AS category,
           rental_price, status[:3] AS status, author[:60] AS author, publisher[:60] AS publisher
    FROM book_intake i
    WHERE rtrim(concat(i.isbn[31:], i.book_title[61:], i.category[31:], i.status[4:], i.author[61:],
                       i.publisher[61:]), ' ') = ''
      AND i.isbn IS NOT NULL
    QUALIFY intake_seq = max(intake_seq) OVER (PARTITION BY i.isbn[:30])
)
SELECT *, 'unchanged' AS action FROM books ANTI JOIN winners USING (isbn)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN books USING (isbn)
UNION ALL
SELECT w.* REPLACE (b.status AS status),
       if((w.book_title, w.category, w.rental_price, w.author, w.publisher) IS DISTINCT FROM
          (b.book_title, b.category, b.rental_price, b.author, b.publisher), 'updated', 'unchanged')
FROM winners w JOIN books b ON b.isbn = w.isbn
