-- Each branch's new loans, open loans and new fines at the close of the day.
WITH first_uses AS (
    SELECT DISTINCT * FROM issue_requests
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY issued_id)
),
served AS (
    SELECT issued_id, emp_id
    FROM first_uses ANTI JOIN issued_status USING (issued_id) JOIN books USING (isbn)
    WHERE status = 'yes' AND length(issued_id) <= 15
      AND (member_id IS NULL OR member_id IN (SELECT member_id FROM members))
      AND (emp_id IS NULL OR emp_id IN (SELECT emp_id FROM employees))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY isbn)
),
loans AS (
    SELECT issued_emp_id AS emp_id, false AS is_new,
           NOT EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id) AS is_open,
           CASE
               WHEN issued_id NOT IN (SELECT issued_id FROM fines)
                    AND DATE '2024-06-01' - issued_date - 30 BETWEEN 31 AND 9999
                   THEN DATE '2024-06-01' - issued_date - 30
           END AS fine_if_open
    FROM issued_status l
    UNION ALL
    SELECT emp_id, true, NOT EXISTS (FROM return_status r WHERE r.issued_id = s.issued_id), NULL
    FROM served s
)
SELECT branch_id,
       count(*) FILTER (is_new) AS new_loans,
       count(*) FILTER (is_open) AS open_loans,
       count(fine_if_open) FILTER (is_open) AS new_fines,
       coalesce(sum(fine_if_open) FILTER (is_open), 0)::DECIMAL(18, 2) AS amount_fined
FROM loans LEFT JOIN employees USING (emp_id)
GROUP BY branch_id
