SELECT request_id, upper(coalesce(phase, 'X')) AS phase_code, upper(coalesce(status, 'X')) AS status_code,
  upper(coalesce(phase, 'X')) = 'COMPLETE' AND upper(coalesce(status, 'X')) = 'NORMAL' AS clean
FROM run_requests WHERE program = 'TXN_IMPORT'
