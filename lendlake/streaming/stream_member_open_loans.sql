-- Each borrower's loans and open loans, once all loans and returns have arrived.
WITH loans AS (
    SELECT issued_member_id AS member_id, issued_date,
           NOT EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id) AS is_open
    FROM issued_status l
    WHERE issued_member_id IS NOT NULL
)
SELECT member_id, count(*) AS loans, count(*) FILTER (is_open) AS open_loans,
       min(issued_date) FILTER (is_open) AS oldest_open_date
FROM loans
GROUP BY member_id
