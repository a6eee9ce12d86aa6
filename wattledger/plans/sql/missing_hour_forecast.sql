-- uses: last_day_slots, staged_readings
SELECT *, true AS is_forecast FROM last_day_slots ANTI JOIN staged_readings USING (plant, ts)
