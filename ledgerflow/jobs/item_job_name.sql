SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.name) END FROM ref_codes r WHERE r.kind = 'JOB' AND r.code_id = i.job_id) AS job_name
FROM (SELECT DISTINCT expenditure_item_id, job_id FROM expenditure_items) i
