-- uses: bridged_delta, load_feed
SELECT area, count(*) AS hour_count, sum(peaks)::BIGINT AS peak_count,
    CASE WHEN count(*) >= 3 THEN nullif(corr(peak_rate, demand), 'NaN') END AS corr_demand
FROM (
    SELECT area, hour(ts - INTERVAL 1 MINUTE) AS hour_of_day,
        count(*) FILTER (energy > 50) AS peaks, avg((energy > 50)::INT) AS peak_rate
    FROM bridged_delta JOIN plants USING (plant)
    WHERE energy IS NOT NULL
    GROUP BY ALL
) JOIN (
    SELECT area, hour(timezone('Europe/Berlin', ts)) AS hour_of_day, avg(load_mw) AS demand
    FROM load_feed
    WHERE load_mw IS NOT NULL
    GROUP BY ALL
) USING (area, hour_of_day)
GROUP BY area
