-- uses: clean_readings
SELECT hour(ts) AS hour_of_day,
    coalesce(sum(energy) FILTER (energy <= 50), 0) / plant_days AS base,
    coalesce(sum(energy) FILTER (energy > 50), 0) / plant_days AS peak,
    base + peak AS total
FROM (SELECT *, count(*) OVER () / 24 AS plant_days FROM clean_readings)
WHERE energy IS NOT NULL
GROUP BY hour_of_day, plant_days
