-- Each member's visits, once all requests have arrived.
WITH marked AS (
    SELECT member_id, isbn, requested_at,
           requested_at > lag(requested_at) OVER (PARTITION BY member_id ORDER BY requested_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM issue_requests WHERE member_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER so_far AS visit
    FROM marked
    WINDOW so_far AS (PARTITION BY member_id ORDER BY requested_at)
)
SELECT member_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS requests, count(DISTINCT isbn) AS distinct_books
FROM numbered
GROUP BY member_id, visit
