-- uses: placed_readings
SELECT *, ts::DATE = max(ts::DATE) OVER () AS is_last_day FROM placed_readings
