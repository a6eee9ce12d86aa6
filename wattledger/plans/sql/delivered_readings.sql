-- uses: load_meter_csv
SELECT file_id, plant, ts_text, reading, received_at,
    CASE WHEN regexp_full_match(ts_text, '\d\d?\.\d\d?\.\d{4} ([01]?\d|2[0-3]):[0-5]?\d')
            AND ts_text NOT LIKE '%.0000 %'
        THEN try_strptime(ts_text, '%d.%m.%Y %H:%M') END AS ts
FROM load_meter_csv JOIN meter_files USING (file_id)
