-- uses: parse_timestamps
SELECT plant, ts, reading FROM parse_timestamps WHERE plant IS NOT NULL AND ts IS NOT NULL
