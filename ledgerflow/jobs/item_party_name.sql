SELECT i.expenditure_item_id,
  CASE WHEN i.system_linkage_function IN ('ST', 'OT', 'PJ')
       THEN (SELECT CASE WHEN count(*) = 1 THEN max(p.full_name) END FROM people p
             WHERE p.person_id = i.incurred_by_person_id)
       ELSE (SELECT CASE WHEN count(*) = 1 THEN max(r.name) END FROM ref_codes r
             WHERE r.kind = 'SUPPLIER' AND r.code_id = i.vendor_id) END AS party_name
FROM (SELECT DISTINCT expenditure_item_id, system_linkage_function, incurred_by_person_id, vendor_id
      FROM expenditure_items) i
