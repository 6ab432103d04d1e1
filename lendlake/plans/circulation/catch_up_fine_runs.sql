-- The new fines of four monthly runs, each seeing only the returns made by its date.
WITH chances AS (
    SELECT issued_id, issued_date,
           unnest(['2024-03-01', '2024-04-01', '2024-05-01', '2024-06-01']::DATE[]) AS run_date
    FROM issued_status ANTI JOIN fines USING (issued_id)
),
fined AS (
    SELECT issued_id, issued_date, min(run_date) AS fine_date
    FROM chances c
    WHERE run_date - issued_date - 30 BETWEEN 31 AND 9999
      AND NOT EXISTS (
          FROM return_status r
          WHERE r.issued_id = c.issued_id AND (return_date IS NULL OR return_date <= run_date)
      )
    GROUP BY issued_id, issued_date
)
SELECT (SELECT coalesce(max(fine_id), 0) FROM fines)
           + row_number() OVER (ORDER BY fine_date, issued_id) AS fine_id,
       issued_id, fine_date, (fine_date - issued_date - 30)::DECIMAL(6, 2) AS fine_amount,
       true AS is_paid
FROM fined
