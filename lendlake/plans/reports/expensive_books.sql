-- The books priced above the threshold. NaN lies above every number.
SELECT * FROM books WHERE rental_price > 5.5 OR isnan(rental_price)
