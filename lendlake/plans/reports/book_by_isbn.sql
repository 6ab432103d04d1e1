-- The book with one exact ISBN.
SELECT * FROM books WHERE isbn = '990-0-041-27731-1'
