SELECT d.department_id,
  CASE WHEN d.department_id IS NULL THEN NULL
       ELSE (SELECT CAST(sum(p.salary) AS DECIMAL(18,2)) FROM people p WHERE p.department_id = d.department_id) END
    AS total_salary
FROM (SELECT DISTINCT department_id FROM people) d
