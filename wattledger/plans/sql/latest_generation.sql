SELECT area, psr_type, ts, CASE WHEN isfinite(generation_mw) THEN generation_mw END AS generation_mw
FROM area_generation
QUALIFY row_number() OVER (PARTITION BY area, psr_type, ts ORDER BY fetched_at DESC) = 1
