-- For every day, the members who borrowed in the three weeks up to it.
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-05-31', INTERVAL 1 DAY))::DATE
               AS business_date
),
active AS (
    SELECT member_id, issued_date + unnest(range(21))::INTEGER AS business_date
    FROM issued_status JOIN members ON member_id = issued_member_id
)
SELECT business_date, count(DISTINCT member_id) AS active_members
FROM calendar LEFT JOIN active USING (business_date)
GROUP BY business_date
