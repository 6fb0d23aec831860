SELECT r.request_id,
  CASE (SELECT count(*) FROM gl_accounts a WHERE a.concatenated_segments = r.argument1)
    WHEN 1 THEN 'FOUND' WHEN 0 THEN 'NOT_FOUND' ELSE 'AMBIGUOUS' END AS resolution,
  (SELECT CASE WHEN count(*) = 1 THEN max(a.code_combination_id) END FROM gl_accounts a
   WHERE a.concatenated_segments = r.argument1) AS code_combination_id,
  (SELECT CASE WHEN count(*) = 1 THEN max(a.enabled_flag) END FROM gl_accounts a
   WHERE a.concatenated_segments = r.argument1) AS enabled_flag
FROM run_requests r WHERE r.program = 'ACCOUNT_STATUS'
