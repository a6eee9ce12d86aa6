-- uses: read_weather
SELECT *, lag(tavg, 2) OVER (PARTITION BY location ORDER BY day) AS tavg_lag2
FROM read_weather
WHERE day BETWEEN DATE '2023-12-30' AND DATE '2024-02-10'
