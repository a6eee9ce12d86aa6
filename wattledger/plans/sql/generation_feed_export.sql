-- uses: generation_feed
SELECT area, psr_type, ts, generation_mw, generation_type,
    lower(replace(generation_type, ' ', '_')) AS file_label
FROM generation_feed
WHERE ts >= TIMESTAMPTZ '2024-02-04 15:00:00+00' AND ts < TIMESTAMPTZ '2024-02-11 15:00:00+00'
