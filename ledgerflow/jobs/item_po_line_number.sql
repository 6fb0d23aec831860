SELECT i.expenditure_item_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(r.code) END FROM ref_codes r
   WHERE r.kind = 'PO_LINE' AND r.code_id = i.po_line_id) AS po_line_number
FROM (SELECT DISTINCT expenditure_item_id, po_line_id FROM expenditure_items) i
