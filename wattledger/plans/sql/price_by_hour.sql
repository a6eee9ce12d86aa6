-- uses: local_prices
SELECT area, hour(local) AS hour_of_day, count(*) AS price_count, avg(price) AS price
FROM local_prices
GROUP BY ALL
