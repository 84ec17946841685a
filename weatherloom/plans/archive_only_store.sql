-- Presence and row counts of the three histories in a store that holds only
-- the archive history.
WITH archive_history AS (
WITH clean AS (
    SELECT city,
           CASE WHEN (NOT isfinite(latitude) AND NOT isinf(latitude)) THEN NULL WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
           CASE WHEN (NOT isfinite(longitude) AND NOT isinf(longitude)) THEN NULL WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude,
           date, sunrise, sunset,
           CASE WHEN (NOT isfinite(rain_sum) AND NOT isinf(rain_sum)) THEN NULL WHEN rain_sum = 0 THEN 0.0 ELSE rain_sum END AS rain_sum,
           CASE WHEN (NOT isfinite(snowfall_sum) AND NOT isinf(snowfall_sum)) THEN NULL WHEN snowfall_sum = 0 THEN 0.0 ELSE snowfall_sum END AS snowfall_sum,
           CASE WHEN (NOT isfinite(temperature_2m_min) AND NOT isinf(temperature_2m_min)) THEN NULL WHEN temperature_2m_min = 0 THEN 0.0 ELSE temperature_2m_min END AS temperature_2m_min,
           CASE WHEN (NOT isfinite(temperature_2m_max) AND NOT isinf(temperature_2m_max)) THEN NULL WHEN temperature_2m_max = 0 THEN 0.0 ELSE temperature_2m_max END AS temperature_2m_max
    FROM raw_archive
)
SELECT DISTINCT city, latitude, longitude, date, sunrise, sunset, rain_sum, snowfall_sum,
       temperature_2m_min, temperature_2m_max
FROM clean
)
SELECT 'archive' AS history, true AS present, count(*) AS rows FROM archive_history
UNION ALL SELECT 'forecast', false, CAST(0 AS BIGINT)
UNION ALL SELECT 'current', false, CAST(0 AS BIGINT)
