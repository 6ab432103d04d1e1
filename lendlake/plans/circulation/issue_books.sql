-- The outcome of each request when every available book goes to its earliest valid one.
WITH requests AS (
    SELECT request_seq, issued_id, isbn,
           length(issued_id) <= 15
           AND issued_id NOT IN (SELECT issued_id FROM issued_status)
           AND request_seq = min(request_seq) OVER (PARTITION BY issued_id)
           AND (member_id IS NULL OR member_id IN (SELECT member_id FROM members))
           AND (emp_id IS NULL OR emp_id IN (SELECT emp_id FROM employees)) AS is_valid
    FROM (SELECT DISTINCT * FROM issue_requests)
),
turns AS (
    SELECT *, min(request_seq) FILTER (is_valid) OVER (PARTITION BY isbn) AS lent_at FROM requests
)
SELECT request_seq, issued_id, isbn,
       CASE
           WHEN status IS DISTINCT FROM 'yes' OR request_seq > lent_at THEN 'unavailable'
           WHEN is_valid THEN 'issued'
           ELSE 'rejected'
       END AS outcome
FROM turns LEFT JOIN books USING (isbn)
