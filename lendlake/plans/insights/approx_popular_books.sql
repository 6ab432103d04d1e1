-- The books with at least a thousandth of their category's loans.
SELECT isbn, category, sum(count(*)) OVER (PARTITION BY category)::BIGINT AS category_loans,
       count(*) AS estimated_loans
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY isbn, category
QUALIFY estimated_loans * 1000 >= category_loans
