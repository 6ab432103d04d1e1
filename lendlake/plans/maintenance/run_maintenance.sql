-- The rows that each step of the upkeep affects and leaves.
WITH cut AS (
    SELECT * REPLACE (if(rtrim(isbn[31:], ' ') = '', isbn[:30], isbn) AS isbn) FROM book_intake
),
intake AS (
    SELECT batch_id, isbn,
           isbn IS NULL
           OR isbn IN (SELECT isbn FROM books)
           OR intake_seq > min(intake_seq) OVER (PARTITION BY isbn)
           OR rtrim(concat(isbn[31:], book_title[61:], category[31:], status[4:], author[61:],
                           publisher[61:]), ' ') <> '' AS is_bad
    FROM cut
),
added AS (SELECT isbn FROM intake QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY batch_id)),
catalogue AS (SELECT isbn FROM books UNION ALL FROM added),
moved AS (
    SELECT DISTINCT member_id FROM address_changes SEMI JOIN members USING (member_id)
    WHERE coalesce(length(rtrim(member_address, ' ')), 0) <= 60
),
deleted AS (
    FROM issued_status
    ANTI JOIN return_status USING (issued_id)
    SEMI JOIN delete_requests ON row_key = issued_id AND table_name = 'issued_status'
),
kept AS (FROM issued_status ANTI JOIN deleted USING (issued_id))
SELECT 'insert_books' AS step, (SELECT count(*) FROM added) AS rows_affected, count(*) AS rows_after
FROM catalogue
UNION ALL
SELECT 'update_members', (SELECT count(*) FROM moved), count(*) FROM members
UNION ALL
SELECT 'delete_loans', (SELECT count(*) FROM deleted), count(*) FROM kept
UNION ALL
SELECT 'delete_fines', count(deleted.issued_id), count(*) - count(deleted.issued_id)
FROM fines LEFT JOIN deleted USING (issued_id)
UNION ALL
SELECT 'count_books', count(*), count(*) FROM catalogue SEMI JOIN kept ON issued_book_isbn = isbn
