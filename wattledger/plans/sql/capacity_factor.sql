-- uses: latest_generation
WITH capacity AS (
    SELECT area, ts, upper(type_column[:3]) AS psr_type,
        CASE WHEN isfinite(mw) AND mw > 0 THEN mw END AS installed
    FROM (
        SELECT * FROM installed_capacity
        QUALIFY row_number() OVER (PARTITION BY area, ts ORDER BY fetched_at DESC) = 1
    ) UNPIVOT INCLUDE NULLS (mw FOR type_column IN (COLUMNS('_mw$')))
)
SELECT g.area, g.psr_type, timezone('Europe/Berlin', g.ts)::DATE AS day, count(*) AS sample_count,
    avg(generation_mw) AS mean_mw,
    sum(generation_mw) FILTER (installed IS NOT NULL) / sum(installed) AS capacity_factor
FROM latest_generation g
ASOF LEFT JOIN capacity c ON g.area = c.area AND g.psr_type = c.psr_type AND g.ts >= c.ts
WHERE generation_mw IS NOT NULL
GROUP BY ALL
