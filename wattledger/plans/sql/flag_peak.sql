-- uses: raw_delta
SELECT *, coalesce(energy > 50, false) AS is_peak FROM raw_delta
