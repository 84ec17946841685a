-- Archive history with city replaced by the id of every equal dimension city.
WITH archive_clean AS (
    SELECT city,
           CASE WHEN (NOT isfinite(latitude) AND NOT isinf(latitude)) THEN NULL WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
           CASE WHEN (NOT isfinite(longitude) AND NOT isinf(longitude)) THEN NULL WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude,
           date, sunrise, sunset,
           CASE WHEN (NOT isfinite(rain_sum) AND NOT isinf(rain_sum)) THEN NULL WHEN rain_sum = 0 THEN 0.0 ELSE rain_sum END AS rain_sum,
           CASE WHEN (NOT isfinite(snowfall_sum) AND NOT isinf(snowfall_sum)) THEN NULL WHEN snowfall_sum = 0 THEN 0.0 ELSE snowfall_sum END AS snowfall_sum,
           CASE WHEN (NOT isfinite(temperature_2m_min) AND NOT isinf(temperature_2m_min)) THEN NULL WHEN temperature_2m_min = 0 THEN 0.0 ELSE temperature_2m_min END AS temperature_2m_min,
           CASE WHEN (NOT isfinite(temperature_2m_max) AND NOT isinf(temperature_2m_max)) THEN NULL WHEN temperature_2m_max = 0 THEN 0.0 ELSE temperature_2m_max END AS temperature_2m_max,
           run_date, ingested_at, source_file, line
    FROM raw_archive
),
archive_history AS (
    SELECT DISTINCT city, latitude, longitude, date, sunrise, sunset, rain_sum, snowfall_sum,
           temperature_2m_min, temperature_2m_max
    FROM archive_clean
),
dimension AS (
    SELECT city_id, city FROM dim_ville
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM dim_ville) + row_number() OVER (ORDER BY city) AS city_id, city
    FROM (SELECT DISTINCT city FROM raw_archive WHERE city NOT IN (SELECT city FROM dim_ville)) n
)
SELECT a.latitude, a.longitude, a.date, a.sunrise, a.sunset, a.rain_sum, a.snowfall_sum,
       a.temperature_2m_min, a.temperature_2m_max, d.city_id
FROM archive_history a LEFT JOIN dimension d ON a.city = d.city
