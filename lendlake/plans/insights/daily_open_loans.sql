-- The loans issued, returned, open and overdue at every branch on every day.
WITH loans AS (
    SELECT issued_id, branch_id, issued_date, coalesce(min(return_date), DATE 'infinity') AS back
    FROM issued_status
    JOIN employees ON emp_id = issued_emp_id
    LEFT JOIN return_status USING (issued_id)
    GROUP BY ALL
    HAVING count(return_id) = 0 OR min(return_date) >= issued_date
),
calendar AS (
    SELECT branch_id,
           unnest(generate_series(DATE '2022-01-01', DATE '2024-05-31', INTERVAL 1 DAY))::DATE
               AS day
    FROM branch
)
SELECT c.branch_id, day AS business_date,
       count(*) FILTER (issued_date = day) AS issued,
       count(*) FILTER (back = day) AS returned,
       count(*) FILTER (back > day) AS open_loans,
       count(*) FILTER (back > day AND day - issued_date > 60) AS overdue_loans
FROM calendar c LEFT JOIN loans l ON l.branch_id = c.branch_id AND day BETWEEN issued_date AND back
GROUP BY c.branch_id, day
