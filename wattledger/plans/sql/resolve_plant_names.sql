-- DuckDB's upper maps letter to letter, so the sharp s is spelt out first.
WITH names AS (
    SELECT plant, upper(replace(trim(plant, ' '), 'ß', 'SS')) AS plain_name,
        bool_or(is_listed) AS is_listed, count(*) FILTER (NOT is_listed) AS row_count
    FROM (
        SELECT plant, false AS is_listed FROM meter_readings WHERE plant IS NOT NULL
        UNION ALL SELECT plant, true FROM plants
    )
    GROUP BY plant
), matched AS (
    SELECT *, count(*) FILTER (is_listed) OVER alike AS matches,
        max(plant) FILTER (is_listed) OVER alike AS any_match
    FROM names
    WINDOW alike AS (PARTITION BY plain_name)
), resolved AS (
    SELECT *, CASE WHEN is_listed THEN plant WHEN matches = 1 THEN any_match END AS registered_plant
    FROM matched
)
SELECT plant, registered_plant,
    CASE WHEN NOT is_listed
            THEN CASE matches WHEN 0 THEN 'unregistered' WHEN 1 THEN 'variant' ELSE 'ambiguous' END
        WHEN sum(row_count) OVER (PARTITION BY registered_plant) > 0 THEN 'registered'
        ELSE 'silent' END AS status,
    row_count
FROM resolved
