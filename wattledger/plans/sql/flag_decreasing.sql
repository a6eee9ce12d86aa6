-- uses: raw_delta
SELECT *, coalesce(energy < 0, false) AS is_decreasing FROM raw_delta
