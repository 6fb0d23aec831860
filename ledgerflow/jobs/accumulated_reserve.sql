-- Created postings plus manual items per posting key, each part rounded to cents.
WITH created AS (
  SELECT org_id, project_id, task_id, expenditure_type, transaction_source,
    round(sum(CASE WHEN attribute10 IS NULL THEN 0
                   WHEN regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN CAST(trim(attribute10) AS DECIMAL(28,10)) ELSE 0 END), 2) AS posted,
    bool_or(attribute10 IS NOT NULL
            AND NOT regexp_full_match(trim(attribute10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bad
  FROM interface_rows WHERE status = 'CREATED'
  GROUP BY ALL),
manual AS (
  SELECT org_id, project_id, task_id, expenditure_type, transaction_source,
         round(sum(coalesce(raw_cost, 0)), 2) AS manual
  FROM (SELECT DISTINCT i.expenditure_item_id, i.org_id, i.project_id, i.task_id, i.expenditure_type,
               i.transaction_source, i.raw_cost
        FROM expenditure_items i
        WHERE coalesce(i.attribute1, 'X') <> (SELECT p.project_number FROM projects p WHERE p.project_id = i.project_id))
  GROUP BY ALL),
keys AS (
  SELECT org_id, project_id, task_id, expenditure_type, transaction_source FROM created
  UNION SELECT org_id, project_id, task_id, expenditure_type, transaction_source FROM manual)
SELECT k.org_id, k.project_id, k.task_id, k.expenditure_type, k.transaction_source,
  CAST(CASE WHEN coalesce(c.bad, false) THEN NULL ELSE coalesce(c.posted, 0) + coalesce(m.manual, 0) END
       AS DECIMAL(18,2)) AS booked,
  coalesce(c.bad, false) AS bad_history
FROM keys k
LEFT JOIN created c ON c.org_id IS NOT DISTINCT FROM k.org_id AND c.project_id IS NOT DISTINCT FROM k.project_id
  AND c.task_id IS NOT DISTINCT FROM k.task_id AND c.expenditure_type IS NOT DISTINCT FROM k.expenditure_type
  AND c.transaction_source IS NOT DISTINCT FROM k.transaction_source
LEFT JOIN manual m ON m.org_id IS NOT DISTINCT FROM k.org_id AND m.project_id IS NOT DISTINCT FROM k.project_id
  AND m.task_id IS NOT DISTINCT FROM k.task_id AND m.expenditure_type IS NOT DISTINCT FROM k.expenditure_type
  AND m.transaction_source IS NOT DISTINCT FROM k.transaction_source
