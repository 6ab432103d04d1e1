-- Each employee with the manager of their branch.
WITH managers AS (SELECT emp_id AS manager_id, emp_name AS manager_name FROM employees)
SELECT emp_id, emp_name, manager_id, manager_name
FROM employees JOIN branch USING (branch_id) JOIN managers USING (manager_id)
