-- uses: clean_readings
SELECT plant, row_number() OVER (PARTITION BY plant ORDER BY energy DESC, ts) - 1 AS peak_rank,
    ts, energy
FROM clean_readings
WHERE energy > 50
