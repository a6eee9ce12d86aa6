-- uses: load_feed
SELECT area, ts,
    local::VARCHAR || '+' || regexp_replace((local - timezone('UTC', ts))::VARCHAR, ':00$', '')
        AS local_time,
    load_mw
FROM (SELECT *, timezone('Europe/Berlin', ts) AS local FROM load_feed)
