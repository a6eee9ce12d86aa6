SELECT location, day, CASE WHEN isfinite(tavg) THEN tavg END AS tavg FROM daily_weather
