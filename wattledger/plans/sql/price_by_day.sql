-- uses: local_prices
SELECT area, local::DATE AS day, count(*) AS price_count,
    least(greatest(avg(price), min(price)), max(price)) AS price,
    min(price) AS min_price, max(price) AS max_price
FROM local_prices
GROUP BY ALL
