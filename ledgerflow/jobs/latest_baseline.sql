-- Baselined versions whose number is the highest of their project and budget type.
SELECT v.budget_version_id, v.project_id, v.budget_type_code, v.version_number
FROM budget_versions v
WHERE v.budget_status_code = 'B' AND v.version_number IS NOT NULL
  AND v.version_number = (
    SELECT max(w.version_number) FROM budget_versions w
    WHERE w.project_id = v.project_id AND w.budget_type_code = v.budget_type_code
      AND w.budget_status_code = 'B' AND w.version_number IS NOT NULL)
