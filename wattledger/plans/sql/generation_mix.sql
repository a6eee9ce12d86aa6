-- uses: latest_generation
SELECT *, 100 * energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY area, day), 0) AS share_pct
FROM (
    SELECT area, timezone('Europe/Berlin', ts)::DATE AS day, psr_type, generation_type,
        sum(generation_mw) / 4 AS energy_mwh
    FROM latest_generation LEFT JOIN production_types USING (psr_type)
    WHERE generation_mw IS NOT NULL
    GROUP BY ALL
)
