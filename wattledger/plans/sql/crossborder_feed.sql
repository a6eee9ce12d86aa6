SELECT area, to_area, ts, CASE WHEN isfinite(flow_mw) THEN flow_mw END AS flow_mw
FROM border_flows
QUALIFY row_number() OVER (PARTITION BY area, to_area, ts ORDER BY fetched_at DESC) = 1
