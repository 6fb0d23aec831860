-- Status of each distinct draft revenue, first rule that matches.
SELECT DISTINCT project_id, draft_revenue_num,
  CASE WHEN generation_error_flag = 'Y' THEN 'GENERATION ERROR'
       WHEN released_date IS NULL THEN 'UNRELEASED'
       WHEN transfer_status_code = 'P' THEN 'RELEASED'
       WHEN transfer_status_code = 'X' THEN 'REJECTED IN TRANSFER'
       WHEN transfer_status_code = 'T' THEN 'TRANSFERRED'
       WHEN transfer_status_code = 'A' THEN 'ACCEPTED'
       WHEN transfer_status_code = 'R' THEN 'REJECTED'
       ELSE 'RECEIVED' END AS status
FROM draft_revenues
