-- uses: price_feed, load_feed, latest_generation, crossborder_feed, control_area_generation_feed
SELECT 'price' AS feed, area, '' AS series, ts, price_eur_mwh AS value FROM price_feed
UNION ALL SELECT 'load', area, '', ts, load_mw FROM load_feed
UNION ALL SELECT 'generation', area, psr_type, ts, generation_mw FROM latest_generation
UNION ALL SELECT 'flow', area, to_area, ts, flow_mw FROM crossborder_feed
UNION ALL SELECT 'unit', area, plant, ts, generation_mw FROM control_area_generation_feed
