-- uses: staged_readings
SELECT (3 - grouping(area) - grouping(psr_type) - grouping(week))::INT AS level,
    area, psr_type, week, count(DISTINCT plant) AS plant_count, count(*) AS row_count,
    count(*) FILTER (is_peak) AS peak_count, count(*) FILTER (is_decreasing) AS drop_count,
    sum(energy) AS total_energy
FROM (
    SELECT s.*, coalesce(area, 'unknown') AS area, coalesce(psr_type, 'unknown') AS psr_type,
        date_trunc('week', ts)::DATE AS week
    FROM staged_readings s LEFT JOIN plants USING (plant)
)
GROUP BY ROLLUP (area, psr_type, week)
HAVING count(*) > 0
