-- uses: feed_values
SELECT feed, area, series, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value
FROM feed_values
GROUP BY ALL
