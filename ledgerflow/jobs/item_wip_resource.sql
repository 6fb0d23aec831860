SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.code) END FROM ref_codes r
   WHERE r.kind = 'WIP_RESOURCE' AND r.code_id = i.wip_resource_id) AS wip_resource
FROM (SELECT DISTINCT expenditure_item_id, wip_resource_id FROM expenditure_items) i
