-- uses: first_double_drop, studied_readings
SELECT i.plant AS incident_plant, i.ts AS incident_ts, r.*
FROM first_double_drop i
JOIN studied_readings r ON r.ts BETWEEN i.ts - INTERVAL 3 HOUR AND i.ts + INTERVAL 3 HOUR
