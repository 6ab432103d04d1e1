-- Every loan with its place in the order of date and id.
SELECT row_number() OVER (ORDER BY issued_date NULLS LAST, issued_id) AS serial_no,
       issued_id, issued_date
FROM issued_status
