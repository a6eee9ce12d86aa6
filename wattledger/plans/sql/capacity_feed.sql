SELECT area, ts, CASE WHEN isfinite(COLUMNS('.*_mw')) THEN COLUMNS('.*_mw') END AS "\0"
FROM installed_capacity
WHERE ts < TIMESTAMPTZ '2024-02-11 15:00:00+00'
QUALIFY row_number() OVER (PARTITION BY area ORDER BY ts DESC, fetched_at DESC) = 1
