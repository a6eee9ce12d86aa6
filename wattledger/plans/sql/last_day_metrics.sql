-- uses: staged_readings
SELECT plant, ts::DATE AS day, count(*) AS total_hours,
    round((avg(energy) FILTER (energy <= 50))::DECIMAL(38, 10), 2)::DOUBLE AS avg_base,
    coalesce(round((avg(energy) FILTER (energy > 50))::DECIMAL(38, 10), 2), 0)::DOUBLE AS avg_peak,
    0::DOUBLE AS pct_decreasing,
    round((100 * avg(is_peak::INT))::DECIMAL(38, 10), 2)::DOUBLE AS pct_peak,
    round(sum(energy)::DECIMAL(38, 10), 2)::DOUBLE AS total_energy
FROM staged_readings
WHERE is_last_day AND energy IS NOT NULL
GROUP BY plant, day
