-- Parent tasks named Sub Project whose number is a child's project number.
SELECT p.project_id AS parent_project_id, u.t.task_id AS task_id, c.project_id AS child_project_id,
       c.project_number AS child_project_number, c.org_id AS child_org_id
FROM projects p, unnest(p.tasks) AS u(t), projects c
WHERE u.t.task_name = 'Sub Project' AND u.t.task_number = c.project_number
