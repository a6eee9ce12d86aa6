-- uses: daily_context
SELECT * EXCLUDE (temp_scaled),
    100 - (tavg_lag2 - min(tavg_lag2) OVER ())
        / coalesce(nullif(max(tavg_lag2) OVER () - min(tavg_lag2) OVER (), 0), 1) * 100
        AS temp_scaled
FROM daily_context
