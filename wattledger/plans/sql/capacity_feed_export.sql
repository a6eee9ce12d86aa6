-- uses: capacity_feed
SELECT * FROM capacity_feed
