-- The new fines of one run, numbered on from the highest stored id.
SELECT (SELECT coalesce(max(fine_id), 0) FROM fines)
           + row_number() OVER (ORDER BY issued_id) AS fine_id,
       issued_id, DATE '2024-06-01' AS fine_date,
       (DATE '2024-06-01' - issued_date - 30)::DECIMAL(6, 2) AS fine_amount, true AS is_paid
FROM issued_status
ANTI JOIN return_status USING (issued_id)
ANTI JOIN fines USING (issued_id)
WHERE DATE '2024-06-01' - issued_date - 30 BETWEEN 31 AND 9999
