-- The new loans, once all requests have arrived.
WITH first_uses AS (
    SELECT DISTINCT * FROM issue_requests
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY issued_id)
)
SELECT issued_id, member_id AS issued_member_id, book_title AS issued_book_name,
       requested_at::DATE AS issued_date, isbn AS issued_book_isbn, emp_id AS issued_emp_id
FROM first_uses ANTI JOIN issued_status USING (issued_id) JOIN books USING (isbn)
WHERE status = 'yes' AND length(issued_id) <= 15
  AND (member_id IS NULL OR member_id IN (SELECT member_id FROM members))
  AND (emp_id IS NULL OR emp_id IN (SELECT emp_id FROM employees))
QUALIFY request_seq = min(request_seq) OVER (PARTITION BY isbn)
