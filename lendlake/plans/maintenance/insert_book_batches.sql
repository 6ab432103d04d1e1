-- The outcome of each batch of new books.
WITH cut AS (
    SELECT * REPLACE (if(rtrim(isbn[31:], ' ') = '', isbn[:30], isbn) AS isbn) FROM book_intake
),
judged AS (
    SELECT batch_id,
           isbn IS NULL
           OR isbn IN (SELECT isbn FROM books)
           OR intake_seq > min(intake_seq) OVER (PARTITION BY isbn)
           OR rtrim(concat(isbn[31:], book_title[61:], category[31:], status[4:], author[61:],
                           publisher[61:]), ' ') <> '' AS is_bad
    FROM cut
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
       if(bad_rows = 0, 'inserted', 'refused') AS outcome
FROM judged
GROUP BY batch_id
