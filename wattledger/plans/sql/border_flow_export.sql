-- uses: crossborder_feed
SELECT *, timezone('Europe/Berlin', ts)::VARCHAR || '+01:00' AS local_time
FROM crossborder_feed
WHERE ts >= TIMESTAMPTZ '2024-02-04 15:00:00+00' AND ts < TIMESTAMPTZ '2024-02-11 15:00:00+00'
