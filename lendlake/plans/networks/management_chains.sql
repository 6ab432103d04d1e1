-- Where each employee's line of branch managers ends.
WITH RECURSIVE bosses AS (
    SELECT e.emp_id AS person, boss.emp_id AS boss
    FROM employees e
    LEFT JOIN branch b ON b.branch_id = e.branch_id
    LEFT JOIN employees boss ON boss.emp_id = b.manager_id
),
walks AS (
    SELECT person AS emp_id, person, boss, [person] AS path FROM bosses
    UNION ALL
    SELECT w.emp_id, b.person, b.boss, list_append(w.path, b.person)
    FROM walks w JOIN bosses b ON b.person = w.boss
    WHERE NOT list_contains(w.path, b.person)
)
SELECT emp_id,
       CASE WHEN person IS NULL THEN 'cycle' WHEN boss IS NULL THEN 'broken' ELSE 'top' END
           AS ending,
       person AS last_emp_id, (len(path) - 1)::INTEGER AS depth
FROM employees LEFT JOIN (FROM walks WHERE boss IS NULL OR boss = person) USING (emp_id)
