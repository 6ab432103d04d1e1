-- The members who wait for each book that is out after the requests are served, in turn.
WITH first_uses AS (
    SELECT DISTINCT * FROM issue_requests
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY issued_id)
),
served AS (
    SELECT isbn, member_id
    FROM first_uses ANTI JOIN issued_status USING (issued_id) JOIN books USING (isbn)
    WHERE status = 'yes' AND length(issued_id) <= 15
      AND (member_id IS NULL OR member_id IN (SELECT member_id FROM members))
      AND (emp_id IS NULL OR emp_id IN (SELECT emp_id FROM employees))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY isbn)
)
SELECT isbn, row_number() OVER (PARTITION BY isbn ORDER BY min(request_seq)) AS place,
       member_id, min(request_seq) AS first_request
FROM issue_requests
JOIN books USING (isbn)
JOIN members USING (member_id)
ANTI JOIN served USING (isbn, member_id)
WHERE status IS DISTINCT FROM 'yes' OR isbn IN (SELECT isbn FROM served)
GROUP BY isbn, member_id
