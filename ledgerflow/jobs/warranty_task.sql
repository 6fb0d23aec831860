-- The project's only task numbered 14001-WCP.
SELECT p.project_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(t.task_id) END
   FROM unnest(p.tasks) AS u(t) WHERE t.task_number = '14001-WCP')::BIGINT AS task_id
FROM projects p
