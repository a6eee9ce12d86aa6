SELECT ts, CASE WHEN isfinite(load_mw) THEN load_mw END AS load_mw, area
FROM grid_load
QUALIFY row_number() OVER (PARTITION BY area, ts ORDER BY fetched_at DESC) = 1
