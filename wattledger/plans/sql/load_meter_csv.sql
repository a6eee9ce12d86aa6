WITH lines AS (
    SELECT file_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS all_lines
        FROM meter_files
    )
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"')
            THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM lines
), bound AS (
    SELECT file_id,
        nullif(b.fields[list_position(h.fields, 'Kraftwerk')], '') AS plant,
        nullif(b.fields[list_position(h.fields, 'Timestamp')], '') AS ts_text,
        b.fields[list_position(h.fields, 'Zaehlerstand')] AS number
    FROM split h JOIN split b USING (file_id)
    WHERE h.line_no = 1 AND b.line_no > 1 AND b.line <> '' AND len(b.fields) = len(h.fields)
        AND list_has_all(h.fields, ['Kraftwerk', 'Timestamp', 'Zaehlerstand'])
)
SELECT file_id, plant, ts_text, try_cast(nullif(number, 'NaN') AS DOUBLE) AS reading
FROM bound
WHERE number IN ('', 'NaN') OR regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
