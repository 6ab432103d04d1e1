-- The share of each month's new members who borrow in that and each later month.
WITH cohorts AS (
    SELECT member_id, reg_date, strftime(reg_date, '%Y-%m') AS cohort,
           count(*) OVER (PARTITION BY strftime(reg_date, '%Y-%m')) AS cohort_size
    FROM members
)
SELECT cohort, date_diff('month', reg_date, issued_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT member_id) AS active_members, active_members / cohort_size AS active_share
FROM issued_status JOIN cohorts ON member_id = issued_member_id
WHERE months_since >= 0
GROUP BY cohort, months_since, cohort_size
