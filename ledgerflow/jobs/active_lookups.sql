SELECT lookup_type, lookup_code, language, meaning,
  coalesce(start_date_active, TIMESTAMP '2025-03-06 00:00:00') <= TIMESTAMP '2025-03-06 00:00:00'
    AND TIMESTAMP '2025-03-06 00:00:00' <= coalesce(end_date_active, TIMESTAMP '2025-03-06 00:00:00') AS active_raw,
  coalesce(CAST(start_date_active AS DATE), DATE '2025-03-06') <= DATE '2025-03-06'
    AND DATE '2025-03-06' <= coalesce(CAST(end_date_active AS DATE), DATE '2025-03-06') AS active_day
FROM lookups WHERE lookup_type = 'WARRANTY_PRJ_TYPES' AND enabled_flag = 'Y'
