-- uses: all_exceptions
SELECT plant, ts, CASE WHEN is_peak THEN 'peak' ELSE 'negative' END AS kind, energy
FROM all_exceptions
