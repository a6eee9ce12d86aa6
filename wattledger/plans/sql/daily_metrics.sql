-- uses: staged_readings
-- Rounding a decimal sends a half up even where its double lies just below the half.
SELECT plant, ts::DATE AS day, count(*) AS total_hours,
    round((avg(energy) FILTER (energy <= 50))::DECIMAL(38, 10), 2)::DOUBLE AS avg_base,
    round((avg(energy) FILTER (energy > 50))::DECIMAL(38, 10), 2)::DOUBLE AS avg_peak,
    round((100 * avg(is_decreasing::INT))::DECIMAL(38, 10), 2)::DOUBLE AS pct_decreasing,
    round((100 * avg(is_peak::INT))::DECIMAL(38, 10), 2)::DOUBLE AS pct_peak,
    round(sum(energy)::DECIMAL(38, 10), 2)::DOUBLE AS total_energy
FROM staged_readings
GROUP BY ALL
