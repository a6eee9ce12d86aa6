-- uses: all_exceptions
SELECT row_number() OVER (ORDER BY ts DESC, plant, energy) AS row_no, plant, ts, energy
FROM all_exceptions
