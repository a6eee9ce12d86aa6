-- uses: clean_readings
WITH bins AS (
    SELECT band, bin::INT AS bin, high, low + (bin + 0.5) * ((high - low) / 49) AS bin_centre,
        low + bin * ((high - low) / 49) AS starts, low + (bin + 1) * ((high - low) / 49) AS ends
    FROM (VALUES ('base', 0, 50), ('peak', 50, 851)) AS bands(band, low, high),
        range(49) AS numbers(bin)
), counts AS (
    SELECT plant, band, bin, count(*) AS value_count
    FROM clean_readings
    JOIN bins ON energy >= starts AND energy <= high AND (energy < ends OR bin = 48)
    GROUP BY ALL
)
SELECT plant, band, bin, bin_centre, coalesce(value_count, 0) AS value_count
FROM (SELECT * FROM (SELECT DISTINCT plant FROM clean_readings), bins)
LEFT JOIN counts USING (plant, band, bin)
