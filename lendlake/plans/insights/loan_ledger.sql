-- One wide row per loan.
SELECT issued_id, issued_date, coalesce(strftime(issued_date, '%Y-%m'), 'unknown') AS issue_month,
       member_name, book_title, category, rental_price, branch_id,
       EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id) AS returned,
       (SELECT min(return_date) FROM return_status r WHERE r.issued_id = l.issued_id)
           AS return_date,
       (SELECT coalesce(sum(fine_amount), 0)::DECIMAL(18, 2)
        FROM fines f WHERE f.issued_id = l.issued_id) AS fined
FROM issued_status l
LEFT JOIN members ON member_id = issued_member_id
LEFT JOIN books ON isbn = issued_book_isbn
LEFT JOIN employees ON emp_id = issued_emp_id
