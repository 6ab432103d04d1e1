-- The rent of all and of returned loans by branch, month and category, with subtotals.
WITH loans AS (
    SELECT branch_id, strftime(issued_date, '%Y-%m') AS issue_month, category, rental_price,
           EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id) AS returned
    FROM issued_status l
    JOIN books ON isbn = issued_book_isbn
    LEFT JOIN employees ON emp_id = issued_emp_id
)
SELECT CASE grouping(branch_id, issue_month, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'branch' ELSE 'all'
       END AS grain,
       branch_id, issue_month, category, count(*) AS loans, sum(rental_price) AS income,
       sum(rental_price) FILTER (returned) AS returned_income
FROM loans
GROUP BY ROLLUP (branch_id, issue_month, category)
HAVING count(*) > 0
