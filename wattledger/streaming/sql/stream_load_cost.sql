-- uses: load_feed, price_feed
SELECT l.area, l.ts, load_mw, price_eur_mwh, load_mw * price_eur_mwh / 4 AS cost_eur
FROM load_feed l
LEFT JOIN price_feed p ON p.area = l.area AND p.ts = to_timestamp(floor(epoch(l.ts) / 3600) * 3600)
WHERE load_mw IS NOT NULL
