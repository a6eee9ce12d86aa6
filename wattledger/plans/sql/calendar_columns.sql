-- uses: placed_readings
SELECT *, hour(ts) AS hour_of_day, ts::DATE AS day FROM placed_readings
