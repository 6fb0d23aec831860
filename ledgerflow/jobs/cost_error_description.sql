SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(l.description) END FROM lookups l
   WHERE l.lookup_type = 'COST DIST REJECTION CODE' AND l.language = 'US' AND l.enabled_flag = 'Y'
     AND l.lookup_code = i.cost_dist_rejection_code
     AND coalesce(CAST(l.start_date_active AS DATE), DATE '2025-03-06') <= DATE '2025-03-06'
     AND coalesce(CAST(l.end_date_active AS DATE), DATE '2025-03-06') >= DATE '2025-03-06') AS cost_error
FROM (SELECT DISTINCT expenditure_item_id, cost_dist_rejection_code FROM expenditure_items) i
