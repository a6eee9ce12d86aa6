-- uses: neighbouring_readings
SELECT *
FROM neighbouring_readings
WHERE ts < TIMESTAMP '2024-02-11'
    AND reading < previous_reading AND previous_reading < start_reading
