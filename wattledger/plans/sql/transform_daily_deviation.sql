-- uses: daily_deviation
SELECT * FROM daily_deviation
