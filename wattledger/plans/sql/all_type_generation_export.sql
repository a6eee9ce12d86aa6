-- uses: latest_generation
SELECT *, 'A73' AS document_type, 'A16' AS process_type
FROM (
    SELECT area, ts, lower(psr_type) || '_mw' AS type_column, generation_mw
    FROM latest_generation
    WHERE ts >= TIMESTAMPTZ '2024-02-04 15:00:00+00' AND ts < TIMESTAMPTZ '2024-02-11 15:00:00+00'
        AND regexp_full_match(psr_type, 'B(0[14-9]|1\d|20)')
) PIVOT (
    max(generation_mw) FOR type_column IN (
        'b01_mw', 'b04_mw', 'b05_mw', 'b06_mw', 'b07_mw', 'b08_mw', 'b09_mw', 'b10_mw', 'b11_mw',
        'b12_mw', 'b13_mw', 'b14_mw', 'b15_mw', 'b16_mw', 'b17_mw', 'b18_mw', 'b19_mw', 'b20_mw'
    )
)
