-- uses: neighbouring_readings, bridged_delta
SELECT plant, raw_total, masked_total, bridged_total, drop_count, masked_peaks, bridged_peaks,
    false_peaks
FROM (
    SELECT plant, sum(energy) AS raw_total, sum(energy) FILTER (energy >= 0) AS masked_total,
        count(*) FILTER (energy < 0) AS drop_count, count(*) FILTER (energy > 50) AS masked_peaks,
        count(*) FILTER (energy > 50 AND previous_reading < start_reading) AS false_peaks
    FROM (SELECT *, reading - previous_reading AS energy FROM neighbouring_readings)
    GROUP BY plant
) JOIN (
    SELECT plant, sum(energy) AS bridged_total, count(*) FILTER (energy > 50) AS bridged_peaks
    FROM bridged_delta
    GROUP BY plant
) USING (plant)
