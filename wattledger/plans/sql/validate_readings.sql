-- uses: parse_timestamps
SELECT plant, count(*) AS row_count, count(*) - count(ts) AS bad_time_count,
    count(*) - count(reading) AS missing_reading_count,
    count(ts) - count(DISTINCT (ts, reading)) FILTER (ts IS NOT NULL) AS repeat_count,
    count(DISTINCT ts) FILTER (is_disputed) AS conflict_count,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_count
FROM (
    SELECT *, min(reading) OVER same_time < max(reading) OVER same_time AS is_disputed
    FROM parse_timestamps
    WINDOW same_time AS (PARTITION BY plant, ts)
)
GROUP BY plant
