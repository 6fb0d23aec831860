SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.code) END FROM ref_codes r
   WHERE r.kind = 'INVENTORY_ITEM' AND r.code_id = i.inventory_item_id AND r.org_id = i.org_id) AS item_number
FROM (SELECT DISTINCT expenditure_item_id, inventory_item_id, org_id FROM expenditure_items) i
