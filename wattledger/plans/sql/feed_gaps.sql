-- uses: feed_values
SELECT feed, area, series AS psr_type, lag(ts) OVER by_time AS gap_start, ts AS gap_end,
    ceil((epoch(ts) - epoch(gap_start)) / CASE feed WHEN 'price' THEN 3600 ELSE 900 END)::BIGINT - 1
        AS missing_steps
FROM feed_values
WHERE feed IN ('price', 'load', 'generation') AND value IS NOT NULL
WINDOW by_time AS (PARTITION BY feed, area, series ORDER BY ts)
QUALIFY missing_steps > 0
