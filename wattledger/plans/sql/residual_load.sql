-- uses: load_feed, latest_generation, price_feed
WITH consumed AS (
    SELECT area, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, avg(load_mw) AS load_mw
    FROM load_feed
    WHERE load_mw IS NOT NULL
    GROUP BY ALL
), per_type AS (
    SELECT area, psr_type, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
        avg(generation_mw) AS mw
    FROM latest_generation
    WHERE psr_type IN ('B16', 'B18', 'B19', 'B20')
    GROUP BY ALL
), priced AS (
    SELECT area, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
        avg(price_eur_mwh) AS price
    FROM price_feed
    GROUP BY ALL
)
SELECT area, hour_start, load_mw, coalesce(sum(mw), 0) AS wind_solar_mw,
    load_mw - wind_solar_mw AS residual_mw, price
FROM consumed LEFT JOIN per_type USING (area, hour_start) LEFT JOIN priced USING (area, hour_start)
GROUP BY area, hour_start, load_mw, price
