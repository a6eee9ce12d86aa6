-- uses: clean_readings, plant_count
SELECT ts::DATE AS day,
    coalesce(sum(energy) FILTER (energy <= 50), 0) / fleet.plant_count AS base,
    coalesce(sum(energy) FILTER (energy > 50), 0) / fleet.plant_count AS peak,
    fleet.plant_count
FROM clean_readings, plant_count AS fleet
WHERE energy IS NOT NULL
GROUP BY day, fleet.plant_count
