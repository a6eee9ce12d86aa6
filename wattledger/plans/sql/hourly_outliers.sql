-- uses: staged_readings
WITH centred AS (
    SELECT *, median(energy) OVER (PARTITION BY plant, hour_of_day) AS median_energy
    FROM staged_readings
    WHERE energy IS NOT NULL
), scaled AS (
    SELECT *, median(abs(energy - median_energy)) OVER (PARTITION BY plant, hour_of_day) AS mad
    FROM centred
)
SELECT plant, ts, energy, median_energy, mad, 0.6745 * (energy - median_energy) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
