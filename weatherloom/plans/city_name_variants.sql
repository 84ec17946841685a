-- City spellings (dimension and landed data) whose NFC, lower-case, space-trimmed
-- form is shared with another spelling, with their dimension id and sources.
WITH seen AS (
    SELECT DISTINCT city, 'archive' AS source FROM raw_archive
    UNION SELECT DISTINCT city, 'forecast' FROM raw_forecast
    UNION SELECT DISTINCT city, 'current' FROM raw_current
    UNION SELECT DISTINCT city, 'dimension' FROM dim_ville
),
names AS (
    SELECT city, array_to_string(list_sort(list(DISTINCT source)), ',') AS sources,
           trim(lower(nfc_normalize(city)), ' ') AS name_key
    FROM seen GROUP BY city
),
shared AS (SELECT name_key FROM names GROUP BY name_key HAVING count(*) > 1)
SELECT n.name_key, n.city, d.city_id, n.sources
FROM names n JOIN shared s ON n.name_key = s.name_key
LEFT JOIN dim_ville d ON n.city = d.city
