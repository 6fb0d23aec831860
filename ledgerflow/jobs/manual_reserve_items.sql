-- Items (once per id) whose attribute1, NULL read as X, is not their project's number.
SELECT DISTINCT i.expenditure_item_id, i.project_id, i.org_id, i.task_id, i.expenditure_type,
       i.transaction_source, i.raw_cost
FROM expenditure_items i
WHERE coalesce(i.attribute1, 'X') <> (SELECT p.project_number FROM projects p WHERE p.project_id = i.project_id)
