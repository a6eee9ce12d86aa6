-- uses: flag_decreasing
SELECT plant, ts, reading, CASE WHEN NOT is_decreasing THEN energy END AS energy, is_decreasing
FROM flag_decreasing
