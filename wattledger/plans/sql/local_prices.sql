-- uses: price_feed
SELECT area, ts, timezone('Europe/Berlin', ts) AS local, price_eur_mwh AS price
FROM price_feed
WHERE price_eur_mwh IS NOT NULL
