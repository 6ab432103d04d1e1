-- The employee ids that stand on more than one loan.
SELECT issued_emp_id, count(*) AS books_amount
FROM issued_status
GROUP BY ALL
HAVING books_amount > 1
