-- The works held under several ISBNs.
WITH works AS (
    SELECT isbn, status,
           regexp_replace(trim(lower(book_title), ' '), ' +', ' ', 'g') AS title,
           regexp_replace(trim(lower(author), ' '), ' +', ' ', 'g') AS writer,
           (SELECT count(*) FROM issued_status WHERE issued_book_isbn = isbn) AS own_loans
    FROM books
)
SELECT min(isbn) AS first_isbn, count(*) AS editions,
       count(*) FILTER (status = 'yes') AS available, sum(own_loans)::BIGINT AS loans
FROM works
WHERE title <> '' AND writer <> ''
GROUP BY title, writer
HAVING editions > 1
