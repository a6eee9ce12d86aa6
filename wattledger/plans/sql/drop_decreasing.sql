-- uses: flag_decreasing
SELECT plant, ts, reading FROM flag_decreasing WHERE NOT is_decreasing
