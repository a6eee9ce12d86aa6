-- uses: delivered_energy, control_area_generation_feed
SELECT plant, count(*) AS matched_hours, sum(energy) AS metered_mwh,
    sum(published) AS published_mwh, avg(abs(energy - published)) AS mean_abs_diff
FROM delivered_energy JOIN (
    SELECT plant, date_trunc('hour', timezone('Europe/Berlin', ts)) AS hour,
        avg(generation_mw) AS published
    FROM control_area_generation_feed
    WHERE generation_mw IS NOT NULL
    GROUP BY ALL
) USING (plant, hour)
GROUP BY plant
