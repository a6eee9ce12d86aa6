-- uses: control_area_generation_feed
SELECT plant, ts, generation_mw, consumption_mw, area, document_type, process_type
FROM control_area_generation_feed
WHERE ts >= TIMESTAMPTZ '2024-02-04 15:00:00+00' AND ts < TIMESTAMPTZ '2024-02-11 15:00:00+00'
