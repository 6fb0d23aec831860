-- Totals print without trailing zeros and without a leading zero before the point.
WITH totals AS (
  SELECT d.department_id,
    CASE WHEN d.department_id IS NULL THEN NULL
         ELSE (SELECT CAST(sum(p.salary) AS DECIMAL(18,2)) FROM people p WHERE p.department_id = d.department_id) END
      AS total_salary
  FROM (SELECT DISTINCT department_id FROM people) d),
printed AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(CAST(total_salary AS VARCHAR),
              '(\.[0-9]*?)0+$', '\1'), '\.$', ''), '^(-?)0\.', '\1.') AS t
  FROM totals)
SELECT department_id, total_salary,
  'Department ID: ' || coalesce(CAST(department_id AS VARCHAR), '') || '- Total Salary: '
    || coalesce(CASE WHEN t = '-0' THEN '0' ELSE t END, '') AS line
FROM printed
