-- uses: fleet_hourly_split, local_prices
SELECT hour_of_day, base, peak, total, price
FROM fleet_hourly_split FULL JOIN (
    SELECT hour(local) AS hour_of_day, avg(price) AS price
    FROM local_prices
    WHERE area = 'CENTRAL' AND local::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-02-09'
    GROUP BY ALL
) USING (hour_of_day)
