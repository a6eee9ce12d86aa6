-- uses: fleet_daily_split, price_by_day, lag_temperature
SELECT day, base, peak, price, tavg, tavg_lag2,
    (price - min(price) OVER ())
        / coalesce(nullif(max(price) OVER () - min(price) OVER (), 0), 1) * 100 AS price_scaled,
    100 - (tavg - min(tavg) OVER ())
        / coalesce(nullif(max(tavg) OVER () - min(tavg) OVER (), 0), 1) * 100 AS temp_scaled
FROM fleet_daily_split JOIN price_by_day USING (day) JOIN lag_temperature USING (day)
WHERE area = 'CENTRAL' AND location = 'WX-CENTRAL'
    AND day BETWEEN DATE '2024-01-01' AND DATE '2024-02-09'
