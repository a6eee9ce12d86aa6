-- uses: load_feed
SELECT area, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS sample_count,
    avg(load_mw) AS mean_mw, min(load_mw) AS min_mw, max(load_mw) AS max_mw
FROM load_feed
WHERE load_mw IS NOT NULL
GROUP BY ALL
