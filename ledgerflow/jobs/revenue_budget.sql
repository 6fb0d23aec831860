-- Header revenue of the latest baselined AR versions, per project with any version.
SELECT p.project_id,
  CAST(coalesce((SELECT sum(coalesce(v.revenue, 0)) FROM budget_versions v
    WHERE v.project_id = p.project_id AND v.budget_type_code = 'AR' AND v.budget_status_code = 'B'
      AND v.version_number = (SELECT max(w.version_number) FROM budget_versions w
        WHERE w.project_id = v.project_id AND w.budget_type_code = 'AR' AND w.budget_status_code = 'B'
          AND w.version_number IS NOT NULL)), 0) AS DECIMAL(18,2)) AS revenue_budget
FROM (SELECT DISTINCT project_id FROM budget_versions) p
