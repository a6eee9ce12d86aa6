-- uses: crossborder_feed
SELECT area, timezone('Europe/Berlin', ts)::DATE AS day, sum(sent) AS export_mwh,
    sum(received) AS import_mwh, sum(sent) - sum(received) AS net_export_mwh
FROM (
    SELECT area, ts, flow_mw AS sent, 0 AS received FROM crossborder_feed
    UNION ALL SELECT to_area, ts, 0, flow_mw FROM crossborder_feed
)
WHERE sent + received IS NOT NULL
GROUP BY ALL
