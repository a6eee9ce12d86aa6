-- uses: priced_plant_days, lag_temperature
SELECT plant, count(*) AS day_count,
    CASE WHEN count(price) >= 3 THEN nullif(corr(total, price), 'NaN') END AS corr_price,
    CASE WHEN count(tavg) >= 3 THEN nullif(corr(total, tavg), 'NaN') END AS corr_tavg,
    CASE WHEN count(tavg_lag2) >= 3 THEN nullif(corr(total, tavg_lag2), 'NaN') END AS corr_tavg_lag2
FROM priced_plant_days LEFT JOIN lag_temperature USING (location, day)
GROUP BY plant
