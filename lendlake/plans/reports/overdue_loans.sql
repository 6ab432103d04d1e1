-- The open loans that are more than 30 days past due, with member and book.
SELECT member_id, member_name, book_title, issued_date,
       strftime(issued_date + 30, '%Y-%m-%d') AS due_date,
       (DATE '2024-06-01' - issued_date - 30)::INTEGER AS days_past_due
FROM issued_status
ANTI JOIN return_status USING (issued_id)
JOIN members ON member_id = issued_member_id
JOIN books ON isbn = issued_book_isbn
WHERE DATE '2024-06-01' - issued_date > 60
