-- uses: neighbouring_readings
WITH located AS (
    SELECT n.*, area FROM neighbouring_readings n LEFT JOIN plants USING (plant)
), incidents AS (
    SELECT * FROM located WHERE reading < previous_reading AND previous_reading < start_reading
)
SELECT i.plant, i.ts, i.area, count(n.plant) AS neighbour_readings,
    count(*) FILTER (n.reading < n.previous_reading) AS neighbour_drops
FROM incidents i LEFT JOIN located n ON n.area = i.area AND n.plant <> i.plant
    AND n.ts BETWEEN i.ts - INTERVAL 3 HOUR AND i.ts + INTERVAL 3 HOUR
GROUP BY ALL
