SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(t.task_number) END FROM projects p, unnest(p.tasks) AS u(t)
   WHERE t.task_id = i.task_id) AS task_number
FROM (SELECT DISTINCT expenditure_item_id, task_id FROM expenditure_items) i
