-- The loans whose noted title is not the catalogue's, and in what way.
SELECT issued_id, isbn, issued_book_name, book_title,
       CASE
           WHEN issued_book_name IS NULL OR book_title IS NULL THEN 'missing'
           WHEN regexp_replace(trim(lower(issued_book_name), ' '), ' +', ' ', 'g')
                = regexp_replace(trim(lower(book_title), ' '), ' +', ' ', 'g')
               THEN 'case_or_spacing'
           ELSE 'different'
       END AS mismatch
FROM issued_status JOIN books ON isbn = issued_book_isbn
WHERE issued_book_name IS DISTINCT FROM book_title
