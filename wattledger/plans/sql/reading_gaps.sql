-- uses: usable_readings
SELECT *, date_diff('minute', gap_start, gap_end) AS gap_minutes,
    greatest(gap_end::DATE - gap_start::DATE - 1, 0) AS missing_days
FROM (
    SELECT plant, ts AS gap_start, lead(ts) OVER (PARTITION BY plant ORDER BY ts) AS gap_end
    FROM (SELECT DISTINCT plant, ts FROM usable_readings)
)
WHERE gap_end > gap_start + INTERVAL 60 MINUTE
