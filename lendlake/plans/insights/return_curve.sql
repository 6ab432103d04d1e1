-- The Kaplan-Meier share of each category's loans still out after so many days.
WITH loans AS (
    SELECT issued_id, category, issued_date, min(return_date) AS back
    FROM issued_status
    JOIN books ON isbn = issued_book_isbn
    LEFT JOIN return_status USING (issued_id)
    WHERE issued_date <= DATE '2024-06-01'
    GROUP BY ALL
    HAVING count(return_id) = 0 OR back >= issued_date
),
durations AS (
    SELECT category, (least(back, DATE '2024-06-01') - issued_date)::INTEGER AS days_out,
           count(*) AS watched, count(*) FILTER (back <= DATE '2024-06-01') AS returned
    FROM loans
    GROUP BY ALL
),
steps AS (
    SELECT category, days_out,
           sum(watched) OVER (PARTITION BY category ORDER BY days_out DESC)::BIGINT AS at_risk,
           returned
    FROM durations
)
SELECT *,
       product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY days_out)
           AS share_still_out
FROM steps
WHERE returned > 0
