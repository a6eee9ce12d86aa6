-- uses: delivered_energy, local_prices
SELECT plant, hour::DATE AS day, sum(energy) AS total_energy,
    sum(energy) FILTER (price IS NOT NULL) AS priced_energy, sum(energy * price) AS revenue_eur
FROM delivered_energy LEFT JOIN plants USING (plant) LEFT JOIN (
    SELECT area, date_trunc('hour', local) AS hour, avg(price) AS price
    FROM local_prices
    GROUP BY ALL
) USING (area, hour)
GROUP BY ALL
