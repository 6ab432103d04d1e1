-- The late fees that were never charged.
WITH loans AS (
    SELECT issued_id, count(return_id) > 0 AS returned,
           (least(min(return_date), DATE '2024-06-01') - issued_date - 30)::INTEGER AS days_late
    FROM issued_status LEFT JOIN return_status USING (issued_id)
    GROUP BY issued_id, issued_date
    HAVING count(return_id) = 0 OR count(return_date) > 0
)
SELECT issued_id, returned, days_late, coalesce(sum(fine_amount), 0)::DECIMAL(18, 2) AS fined,
       (days_late - fined)::DECIMAL(18, 2) AS unbilled
FROM loans LEFT JOIN fines USING (issued_id)
WHERE days_late > 30
GROUP BY issued_id, returned, days_late
HAVING unbilled > 0
