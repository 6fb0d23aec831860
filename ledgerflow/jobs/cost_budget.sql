-- Cost budget on the warranty task from the latest baselined AC versions.
WITH task AS (
  SELECT p.project_id,
    (SELECT CASE WHEN count(*) = 1 THEN max(t.task_id) END
     FROM unnest(p.tasks) AS u(t) WHERE t.task_number = '14001-WCP') AS task_id
  FROM projects p)
SELECT k.project_id,
  CAST(coalesce((SELECT sum(coalesce(l.raw_cost, 0)) FROM budget_versions v, unnest(v.lines) AS u(l)
    WHERE v.project_id = k.project_id AND l.task_id = k.task_id
      AND v.budget_type_code = 'AC' AND v.budget_status_code = 'B'
      AND v.version_number = (SELECT max(w.version_number) FROM budget_versions w
        WHERE w.project_id = v.project_id AND w.budget_type_code = 'AC' AND w.budget_status_code = 'B'
          AND w.version_number IS NOT NULL)), 0) AS DECIMAL(18,2)) AS cost_budget
FROM task k WHERE k.task_id IS NOT NULL
