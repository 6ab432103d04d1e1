-- The desk's notice for each request, going by the stored flags.
SELECT DISTINCT request_seq, b.isbn AS book_id, book_title, status AS book_status,
       printf(if(status = 'yes',
                 'Id: %s, Book: %s -> Is available and now will be issued!',
                 'At this moment Id: %s, Book: %s, is not available and cannot be issued!'),
              coalesce(b.isbn, '<NULL>'), coalesce(book_title, '<NULL>')) AS notice
FROM issue_requests r LEFT JOIN books b ON b.isbn = r.isbn
