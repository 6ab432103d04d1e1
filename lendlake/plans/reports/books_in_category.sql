-- The books of one exact category.
SELECT * FROM books WHERE category = 'History'
