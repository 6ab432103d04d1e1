-- The outcome of each requested deletion of a loan.
WITH judged AS (
    SELECT DISTINCT row_key AS issued_id,
           CASE
               WHEN row_key NOT IN (SELECT issued_id FROM issued_status) THEN 'not_found'
               WHEN row_key IN (SELECT issued_id FROM return_status) THEN 'refused'
               ELSE 'deleted'
           END AS outcome
    FROM delete_requests
    WHERE table_name = 'issued_status' AND row_key IS NOT NULL
)
SELECT issued_id, outcome, count(fine_id) FILTER (outcome = 'deleted') AS fines_deleted
FROM judged LEFT JOIN fines USING (issued_id)
GROUP BY issued_id, outcome
