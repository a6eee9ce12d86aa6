SELECT ts, CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END AS price_eur_mwh, area
FROM day_ahead_prices
QUALIFY row_number() OVER (PARTITION BY area, ts ORDER BY fetched_at DESC) = 1
