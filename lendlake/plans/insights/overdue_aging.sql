-- Each branch's open loans by how far they are past due.
WITH still_out AS (
    SELECT *, DATE '2024-06-01' - issued_date - 30 AS past_due
    FROM issued_status ANTI JOIN return_status USING (issued_id)
)
SELECT branch_id,
       CASE
           WHEN past_due > 365 THEN 'over_a_year'
           WHEN past_due > 30 THEN 'overdue'
           WHEN past_due > 0 THEN 'grace'
           WHEN past_due <= 0 THEN 'not_due'
           ELSE 'undated'
       END AS age_band,
       count(*) AS loans, count(DISTINCT issued_member_id) AS borrowers,
       sum(rental_price) AS rental_value
FROM still_out
LEFT JOIN employees ON emp_id = issued_emp_id
LEFT JOIN books ON isbn = issued_book_isbn
GROUP BY ALL
