-- uses: crossborder_feed
WITH RECURSIVE links AS (
    SELECT area, to_area FROM crossborder_feed WHERE flow_mw > 0
    UNION SELECT to_area, area FROM crossborder_feed WHERE flow_mw > 0
), reach(area, reached) AS (
    SELECT area, area FROM (SELECT unnest([area, to_area]) AS area FROM border_flows)
    UNION
    SELECT reach.area, links.to_area FROM reach JOIN links ON links.area = reach.reached
)
SELECT area, min(reached) AS region, count(DISTINCT reached) AS region_size FROM reach GROUP BY area
