-- uses: clean_readings, price_by_day
SELECT plant, day, total, location, price
FROM (
    SELECT plant, ts::DATE AS day, sum(energy) AS total
    FROM clean_readings
    WHERE energy IS NOT NULL
    GROUP BY ALL
) LEFT JOIN plants USING (plant) LEFT JOIN price_by_day USING (area, day)
