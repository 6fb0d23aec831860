SELECT p.project_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(o.name) END FROM ref_codes o
   WHERE o.kind = 'ORGANIZATION' AND o.code_id = p.carrying_out_organization_id) AS organization_name
FROM projects p
