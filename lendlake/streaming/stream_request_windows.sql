-- The requests of each branch and hour, once all have arrived.
SELECT branch_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status IS DISTINCT FROM 'yes') AS unavailable_requests
FROM (SELECT DISTINCT * FROM issue_requests)
LEFT JOIN employees USING (emp_id)
LEFT JOIN books USING (isbn)
GROUP BY ALL
