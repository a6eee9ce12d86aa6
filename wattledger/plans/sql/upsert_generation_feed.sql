SELECT area, psr_type, ts, last(mw ORDER BY fetched_at) AS generation_mw,
    max(fetched_at) AS last_fetched_at, first(mw ORDER BY fetched_at) AS first_mw,
    min(fetched_at) AS first_fetched_at, generation_mw IS DISTINCT FROM first_mw AS is_revised
FROM (
    SELECT area, psr_type, ts, fetched_at,
        CASE WHEN isfinite(generation_mw) THEN generation_mw END AS mw
    FROM area_generation
)
GROUP BY area, psr_type, ts
