-- uses: local_prices
WITH marked AS (
    SELECT *, coalesce(
        lag(price) OVER series < 0 AND epoch(ts) - epoch(lag(ts) OVER series) = 3600, false
    ) AS continues
    FROM local_prices
    WINDOW series AS (PARTITION BY area ORDER BY ts)
), numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY area ORDER BY ts) AS spell
    FROM marked
    WHERE price < 0
)
SELECT area, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts, count(*) AS hour_count,
    min(price) AS min_price, avg(price) AS mean_price
FROM numbered
GROUP BY area, spell
