-- With no filter given, every project with a number, a type and a known unit.
SELECT p.project_id FROM projects p
WHERE p.project_number IS NOT NULL AND p.project_type IS NOT NULL
  AND EXISTS (SELECT 1 FROM ref_codes u WHERE u.kind = 'OPERATING_UNIT' AND u.code_id = p.org_id AND u.code IS NOT NULL)
