-- uses: price_feed, load_feed, generation_feed
SELECT feed, power.area, psr_type, timezone('Europe/Berlin', power.ts)::DATE AS day,
    sum(mw) / 4 AS energy_mwh,
    coalesce(sum(mw) FILTER (price_eur_mwh IS NOT NULL), 0) / 4 AS priced_mwh,
    sum(mw * price_eur_mwh) / nullif(sum(mw) FILTER (price_eur_mwh IS NOT NULL), 0) AS capture_price
FROM (
    SELECT 'load' AS feed, area, '' AS psr_type, ts, load_mw AS mw FROM load_feed
    UNION ALL SELECT 'generation', area, psr_type, ts, generation_mw FROM generation_feed
) AS power
LEFT JOIN price_feed ON price_feed.area = power.area
    AND price_feed.ts = to_timestamp(floor(epoch(power.ts) / 3600) * 3600)
WHERE mw IS NOT NULL
GROUP BY ALL
