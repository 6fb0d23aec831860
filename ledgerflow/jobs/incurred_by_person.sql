SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(p.full_name) END FROM people p
   WHERE p.person_id = i.incurred_by_person_id) AS person_name
FROM (SELECT DISTINCT expenditure_item_id, incurred_by_person_id FROM expenditure_items) i
