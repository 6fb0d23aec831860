SELECT lookup_type, lookup_code, language, regexp_extract_all(lookup_code, '[^_|]+')[1] AS token
FROM lookups
