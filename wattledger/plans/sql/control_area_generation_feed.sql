SELECT plant, ts, area,
    CASE WHEN isfinite(generation_mw) THEN generation_mw END AS generation_mw,
    CASE WHEN isfinite(consumption_mw) THEN consumption_mw END AS consumption_mw,
    'A73' AS document_type, 'A16' AS process_type
FROM unit_generation
QUALIFY row_number() OVER (PARTITION BY plant, ts ORDER BY fetched_at DESC) = 1
