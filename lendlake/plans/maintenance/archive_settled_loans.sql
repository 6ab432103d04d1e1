-- The loans that were returned and paid up before the cutoff.
SELECT issued_id, issued_date, returns_moved, coalesce(fines_moved, 0) AS fines_moved
FROM issued_status
JOIN (
    SELECT issued_id, count(*) AS returns_moved FROM return_status
    GROUP BY issued_id
    HAVING bool_and(coalesce(return_date < DATE '2023-06-01', false))
) USING (issued_id)
LEFT JOIN (
    SELECT issued_id, count(*) AS fines_moved,
           bool_and(coalesce(is_paid AND fine_date < DATE '2023-06-01', false)) AS paid_up
    FROM fines GROUP BY issued_id
) USING (issued_id)
WHERE issued_date < DATE '2023-06-01' AND paid_up IS NOT false
