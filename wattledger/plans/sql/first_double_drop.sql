-- uses: consecutive_drops
SELECT * FROM consecutive_drops ORDER BY ts, plant LIMIT 1
