-- The fines charged, paid and unpaid per branch and month, and the unpaid balance.
WITH months AS (
    SELECT branch_id, strftime(fine_date, '%Y-%m') AS fine_month, count(*) AS fine_count,
           sum(fine_amount)::DECIMAL(18, 2) AS charged,
           coalesce(sum(fine_amount) FILTER (is_paid), 0)::DECIMAL(18, 2) AS paid,
           coalesce(sum(fine_amount) FILTER (NOT is_paid), 0)::DECIMAL(18, 2) AS unpaid
    FROM fines
    LEFT JOIN issued_status USING (issued_id)
    LEFT JOIN employees ON emp_id = issued_emp_id
    GROUP BY ALL
)
SELECT *,
       sum(unpaid) OVER (PARTITION BY branch_id ORDER BY fine_month)::DECIMAL(18, 2)
           AS unpaid_to_date
FROM months
