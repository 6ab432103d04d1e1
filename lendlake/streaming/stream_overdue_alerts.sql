-- The loans that turned overdue, once all loans and returns have arrived.
SELECT issued_id, issued_member_id AS member_id, issued_date + 61 AS alert_date,
       min(return_date) AS cleared_date
FROM issued_status LEFT JOIN return_status USING (issued_id)
WHERE issued_date + 61 <= DATE '2024-06-01'
GROUP BY issued_id, issued_member_id, issued_date
HAVING count(return_id) FILTER (return_date IS NULL OR return_date < issued_date + 61) = 0
