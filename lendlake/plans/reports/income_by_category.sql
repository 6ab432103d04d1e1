-- The rent and the loans of each category.
SELECT category, sum(rental_price) AS total_income, count(*) AS books_quantity
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY category
ORDER BY total_income DESC NULLS FIRST
